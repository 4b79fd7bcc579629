"""Slow, row-by-row reference implementations for validating the library's results."""

import csv
import io
import re
import string
from collections import Counter

import numpy as np

from tamiz.sources.csv_files import (
    DELIMITERS,
    LABEL_ALIASES,
    MISSING_MARKERS,
    TEXT_ALIASES,
)
from tests.compare import table

csv.field_size_limit(1 << 30)


def _parse_records(content, delimiter):
    """Return the complete records and whether a quote is unclosed, detected by it consuming a sentinel line."""
    *records, last_record = filter(
        None,
        csv.reader(io.StringIO(content + "\nend", newline=""), delimiter=delimiter),
    )
    return records, last_record != ["end"]


def parse_file(raw_bytes):
    """Return a CSV file's header metadata, status and (text, label) pairs."""
    try:
        encoding, content = "utf-8", (raw_bytes or b"").decode("utf-8").removeprefix(
            "﻿"
        )
    except UnicodeDecodeError:
        encoding, content = "latin-1", raw_bytes.decode("latin-1")
    header = {
        "encoding": encoding,
        **dict.fromkeys(["delimiter", "column_names", "text_column", "label_column"]),
    }
    for delimiter in DELIMITERS:
        records, has_unclosed_quote = _parse_records(content, delimiter)
        columns = [name.strip().lower() for name in records[0]] if records else []
        text_cols, label_cols = (
            [name for name in columns if name in aliases]
            for aliases in (TEXT_ALIASES, LABEL_ALIASES)
        )
        if text_cols and label_cols:
            header.update(
                delimiter=delimiter,
                column_names=columns,
                text_column=text_cols[0],
                label_column=label_cols[0],
            )
            if has_unclosed_quote or max(map(len, records)) > len(columns):
                return header, "malformed", []
            padded = [record + [""] * len(columns) for record in records[1:]]
            raw_pairs = [
                (
                    record[columns.index(text_cols[0])],
                    record[columns.index(label_cols[0])],
                )
                for record in padded
            ]
            pairs = [
                tuple(None if value in MISSING_MARKERS else value for value in pair)
                for pair in raw_pairs
            ]
            return header, "ok", pairs
    return header, "missing_columns" if content.strip("\r\n") else "empty", []


def parse_raw_records(files):
    return [
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            "text": text,
            "raw_label": label,
        }
        for file in files
        for record_no, (text, label) in enumerate(parse_file(file["raw_bytes"])[2], 1)
    ]


def codes(labels):
    raw_labels = set(labels) - {None}
    is_numeric = all(
        re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", label, re.ASCII)
        for label in raw_labels
    )
    cast = float if is_numeric else str
    classes = sorted(set(map(cast, raw_labels)))
    return {None: -1, **{label: classes.index(cast(label)) for label in raw_labels}}


def parse_encoded_records(files):
    """Parse the files as a single dataset and return its label-encoded records."""
    records = parse_raw_records(files)
    code_by_label = codes(record["raw_label"] for record in records)
    for record in records:
        record.update(
            text=record["text"] or "nan", target=code_by_label[record.pop("raw_label")]
        )
    return records


def make_cleaner(data_dir):
    stopwords = {row["word"] for row in table(data_dir, "stopwords")}
    lemmas_by_form = {}
    for row in table(data_dir, "lemmas"):
        if row["lemma"] is not None:
            lemmas_by_form.setdefault(row["form"], []).append(row["lemma"])

    def clean(text):
        without_urls = re.sub(
            r"(http|www\.)\S+", " ", ("nan" if text is None else text).lower()
        )
        tokens = "".join(
            char for char in without_urls if char not in string.punctuation
        ).split()
        valid_tokens = filter(
            lambda token: token.isalpha() and token not in stopwords, tokens
        )
        return [
            min(sorted(lemmas_by_form.get(token, [token])), key=len)
            for token in valid_tokens
        ]

    return clean


class SavedModel:
    def __init__(self, data_dir):
        self.clean = make_cleaner(data_dir)
        self.entries = {
            row["token"]: row for row in table(data_dir, "model_vocabulary")
        }
        self.layers = {
            row["layer_name"]: {name: np.array(value) for name, value in row.items()}
            for row in table(data_dir, "model_layers")
        }

    def vectors(self, text):
        return [
            self.entries.get(token, self.entries["[UNK]"])["embedding"]
            for token in self.clean(text)[:120]
        ]

    def mean(self, text):
        return np.mean(self.vectors(text) or [[0.0] * 64], axis=0)

    def dense(self, x, *layer_names):
        for layer in map(self.layers.get, layer_names):
            x = x @ layer["kernel"].reshape(len(x), -1) + layer["bias"]
            x = {"relu": np.maximum(x, 0), "tanh": np.tanh(x), "linear": x}[
                str(layer["activation"])
            ]
        return x

    def pooled_logits(self, text):
        return self.dense(self.mean(text), "pooled_hidden", "pooled_logits")

    def states(self, inputs, layer_name):
        layer = self.layers[layer_name]
        states = [np.zeros(layer["n_units"])]
        for x in inputs:
            x_proj = np.split(
                x @ layer["kernel"].reshape(len(x), -1) + layer["bias"], 3
            )
            h_proj = np.split(
                states[-1] @ layer["state_kernel"].reshape(len(states[0]), -1)
                + layer["state_bias"],
                3,
            )
            z, r = (1 / (1 + np.exp(-x_proj[gate] - h_proj[gate])) for gate in (0, 1))
            states.append(z * states[-1] + (1 - z) * np.tanh(x_proj[2] + r * h_proj[2]))
        return states

    def recurrent_logits(self, text):
        x = self.vectors(text)
        forward = self.states(x, "gru1_forward")[1:]
        backward = self.states(x[::-1], "gru1_backward")[:0:-1]
        x = [np.concatenate(pair) for pair in zip(forward, backward)]
        final_state = np.concatenate(
            [
                self.states(x, "gru2_forward")[-1],
                self.states(x[::-1], "gru2_backward")[-1],
            ]
        )
        return self.dense(final_state, "gru_hidden", "gru_logits")


def predict_from_logits(logits):
    exp_logits = np.exp(logits - logits.max())
    return {
        "p1": float(exp_logits[1] / exp_logits.sum()),
        "prediction": int(logits.argmax()),
    }


def macro_f1(rows, prediction_col="prediction"):
    pairs = [(row["target"], row[prediction_col]) for row in rows]
    totals = Counter(code for pair in pairs for code in pair)
    true_positives = Counter(a for a, b in pairs if a == b)
    return sum(2 * true_positives[code] / totals[code] for code in totals) / len(totals)


def allocate_training_sizes(class_sizes):
    """Return each class's training row count in a stratified 80/20 split, using the largest remainder method."""
    total = sum(class_sizes.values())
    n_train = total * 4 // 5
    quotas = {code: n_train * size // total for code, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda code: (-(n_train * class_sizes[code] % total), code)
    )
    return {
        code: quota + (code in by_remainder[: n_train - sum(quotas.values())])
        for code, quota in quotas.items()
    }


def has_balanced_folds(rows, n_folds):
    """Return whether fold sizes differ by at most 1, both overall and within each class."""
    groups = [
        rows,
        *(
            [row for row in rows if row["target"] == code]
            for code in {row["target"] for row in rows}
        ),
    ]
    sizes = [
        [sum(row["fold"] == fold for row in group) for fold in range(1, n_folds + 1)]
        for group in groups
    ]
    return sum(sizes[0]) == len(rows) and all(
        max(counts) - min(counts) <= 1 for counts in sizes
    )


def circuit_expectations(angles, weights):
    """Return the hybrid head's Pauli-Z expectations, simulated gate by gate on a state with one axis per qubit."""
    paulis = {"x": [[0, 1], [1, 0]], "y": [[0, -1j], [1j, 0]], "z": [[1, 0], [0, -1]]}
    state = np.zeros([2] * 5, complex)
    state.flat[0] = 1

    def rotate(axis, qubit, angle):
        gate = np.cos(angle / 2) * np.eye(2) - 1j * np.sin(angle / 2) * np.array(
            paulis[axis]
        )
        view = np.moveaxis(state, qubit, 0)
        view[:] = np.tensordot(gate, view, 1)

    for qubit, angle in enumerate(angles):
        rotate("x", qubit, angle)
    for layer, layer_weights in enumerate(np.reshape(weights, (3, 5, 3)), 1):
        for (qubit, rotation_index), angle in np.ndenumerate(layer_weights):
            rotate("zyz"[rotation_index], qubit, angle)
        for qubit in range(5):
            view = np.moveaxis(state, (qubit, (qubit + layer) % 5), (0, 1))
            view[1] = view[1, ::-1].copy()
    return [1 - 2 * np.sum(abs(state.take(1, qubit)) ** 2) for qubit in range(5)]
