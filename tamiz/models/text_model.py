"""A trained network and the preprocessing needed to score raw text, stored as tables that can be saved and loaded."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import list_lengths, matrix_to_lists
from tamiz.functions.logits import positive_probability, argmax_class
from tamiz.models.layers import (
    Dense,
    Embedding,
    MeanEmbedding,
    BidirectionalGru,
    Weights,
)
from tamiz.models.network import Network, LayerStack, to_float64, compute_outputs
from tamiz.operators.cleaning import Cleaner, Standardiser, Tokenizer
from tamiz.operators.lookup import (
    lookup_array_elements,
    collect_if_small,
    collect_summary,
    create_local_df,
)
from tamiz.operators.sequences import Encoder
from tamiz.operators.vocabulary import PADDING_ID
from tamiz.session import run_concurrently
from tamiz.settings import BACKBONES, DEFAULTS
from tamiz.sources.files import Folder
from tamiz.sources.stored_table import iter_current_parts, write_part
from tamiz.sources.tables import read_table

MAX_LAYERS = 100
# Dense layer names for each backbone and for the head, in execution order.
DENSE_LAYERS = {
    "pooled": ("pooled_hidden", "pooled_logits"),
    "recurrent": ("gru_hidden", "gru_logits"),
    "linear": ("linear_logits",),
    "head": ("head_projection", "head_block", "head_hidden", "head_logits"),
}


@dataclass
class TextModel:
    """A text classifier whose `vocabulary` and `layers` follow the `model_vocabulary` and `model_layers` schemas.

    Scoring needs no shuffle: Spark fuses cleaning, encoding and inference into one Arrow call per
    batch. A vocabulary too large to broadcast is joined to the tokens instead.
    """

    tokenizer: Tokenizer
    vocabulary: DataFrame
    layers: DataFrame
    seq_len: int = DEFAULTS.seq_len

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        folder: str,
        seq_len: int = DEFAULTS.seq_len,
        clean: bool = True,
    ) -> TextModel:
        """Read a model from the tables in `folder`, including its lexicons if `clean` is set."""
        tokenizer = Cleaner.from_tables(spark, folder) if clean else Standardiser()
        vocabulary_df = read_table(spark, folder, "model_vocabulary")
        layers_df = read_table(spark, folder, "model_layers")
        return cls(tokenizer, vocabulary_df, layers_df, seq_len)

    @classmethod
    def from_network(
        cls,
        network: Network,
        vocabulary_df: DataFrame,
        tokenizer: Tokenizer,
        seq_len: int,
    ) -> TextModel:
        """Build a model from a trained backbone and its training vocabulary (`token_id`, `token`)."""
        spark = vocabulary_df.sparkSession
        embeddings = network.weights["embedding"]
        entries = collect_summary(
            vocabulary_df.selectExpr("token", "token_id AS token_index"),
            "tokens",
            len(embeddings),
        )
        entries = entries.append_column(
            "embedding", matrix_to_lists(embeddings[entries["token_index"].to_numpy()])
        )
        return cls(
            tokenizer,
            create_local_df(spark, entries),
            create_local_df(spark, _build_layer_table(network)),
            seq_len,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        """Load the latest fully saved model from `path`."""
        part = next(iter_current_parts(Folder.at(spark, path)), None)
        if part is None:
            raise FileNotFoundError(f"There is no completely saved model in {path}.")
        tables = part.notes["tables"]
        if incomplete := [
            name
            for name, files in tables.items()
            if files != _list_parquet_files(part.folder, name)
        ]:
            raise FileNotFoundError(
                f"The model in {part.folder.path} is incomplete: files of {incomplete} are missing."
            )
        return cls.from_tables(
            spark, part.folder.path, part.notes["seq_len"], clean="stopwords" in tables
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the weights, the vocabulary and any lexicons, keyed by saved table name."""
        return {
            "model_vocabulary": self.vocabulary,
            "model_layers": self.layers,
            **self.tokenizer.tables(),
        }

    def save(self, path: str) -> None:
        """Save weights, vocabulary, lexicons and settings. Any previous model stays valid until all are written."""
        tables = self.tables()

        def write_tables(folder: Folder) -> dict:
            run_concurrently(
                lambda name: tables[name].write.parquet(
                    f"{folder.path}/{name}.parquet"
                ),
                tables,
            )
            return {
                "seq_len": self.seq_len,
                "tables": {name: _list_parquet_files(folder, name) for name in tables},
            }

        write_part(Folder.at(self.layers.sparkSession, path), write_tables)

    def with_layers(self, network: Network) -> TextModel:
        """Return a copy of this model with the layers of `network`, such as a new head, upserted by name."""
        new_layers = _build_layer_table(network)
        unchanged_df = self.layers.filter(
            ~F.col("layer_name").isin(new_layers["layer_name"].to_pylist())
        )
        return replace(
            self,
            layers=unchanged_df.unionByName(
                create_local_df(unchanged_df.sparkSession, new_layers)
            ),
        )

    def stack(self, name: str | None = None) -> LayerStack:
        """Return the layers from token ids to logits for a backbone name or 'head' (default: the first backbone)."""
        name = name or next(
            (name for name in BACKBONES if DENSE_LAYERS[name][0] in self._layers),
            BACKBONES[0],
        )
        if name == "head":
            base = self.stack()[:-1]
        elif name == "recurrent":
            gru1_shape = self._shape("gru1_forward")
            gru2_shape = self._shape("gru2_forward")
            base = (
                Embedding(),
                BidirectionalGru("gru1", *gru1_shape),
                BidirectionalGru("gru2", *gru2_shape, final_only=True),
            )
        else:
            base = (MeanEmbedding(),)
        return *base, *(
            Dense(layer, *self._shape(layer), self._activation(layer))
            for layer in DENSE_LAYERS[name]
        )

    def encode(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with unpadded `token_ids` from the model's vocabulary."""
        return self._encoder.encode(self.tokenizer.tokenize(df, text_col), self.seq_len)

    def apply(
        self, df: DataFrame, text_col: str = "text", **stacks: LayerStack
    ) -> DataFrame:
        """Replace the text column with `n_ids` and one `array<double>` column for each named layer stack."""
        return self._run(self.encode(df, text_col), stacks)

    def logits(
        self, df: DataFrame, text_col: str = "text", stack: str | None = None
    ) -> DataFrame:
        """Replace the text column with `n_ids` and `logits`."""
        return self.apply(df, text_col, logits=self.stack(stack))

    def classify(
        self, df: DataFrame, text_col: str = "text", stack: str | None = None
    ) -> DataFrame:
        """Compute `logits`, then add the argmax `prediction` and `p1`, which is null unless there are two classes."""
        p1 = F.when(F.expr("size(logits) = 2"), positive_probability())
        return self.logits(df, text_col, stack).withColumns(
            {"p1": p1, "prediction": argmax_class()}
        )

    def token_logits(self) -> DataFrame:
        """Return the vocabulary, excluding padding, with the `logits` of each token scored as a single-token text."""
        tokens_df = self.vocabulary.filter(f"token_index != {PADDING_ID}").withColumn(
            "token_ids", F.array("token_index")
        )
        return self._run(tokens_df, {"logits": self.stack()}).drop("n_ids")

    def _run(self, encoded_df: DataFrame, stacks: dict[str, LayerStack]) -> DataFrame:
        passthrough_cols = encoded_df.drop("token_ids").columns
        weights = self._weights(sum(stacks.values(), ()))
        use_join = self._entries is None
        if use_join:
            embeddings_df = self.vocabulary.select("token_index", "embedding")
            encoded_df = lookup_array_elements(
                encoded_df, "token_ids", embeddings_df, ["token_index"]
            )
            weights["embedding"] = np.zeros(
                (0, len(embeddings_df.first()["embedding"]))
            )
        else:
            weights["embedding"] = _build_embedding_matrix(self._entries)
        broadcast_weights = encoded_df.sparkSession.sparkContext.broadcast(weights)

        @F.arrow_udf(
            ", ".join(["n_ids int", *(f"{name} array<double>" for name in stacks)])
        )
        def predict_batch(sequences: pa.Array) -> pa.Array:
            flattened = sequences.flatten()
            lengths = list_lengths(sequences)
            batch_weights = dict(broadcast_weights.value)
            if use_join:
                # The join attached a vector to every token; use these as the batch's embedding table.
                batch_weights["embedding"] = (
                    flattened.flatten()
                    .to_numpy()
                    .reshape(-1, batch_weights["embedding"].shape[1])
                )
            ids = np.arange(len(flattened)) if use_join else flattened.to_numpy()
            outputs = compute_outputs(
                list(stacks.values()), to_float64(batch_weights), ids, lengths
            )
            return pa.StructArray.from_arrays(
                [lengths, *map(matrix_to_lists, outputs)], ["n_ids", *stacks]
            )

        input_col = "token_ids.embedding" if use_join else "token_ids"
        return encoded_df.withColumn("_outputs", predict_batch(input_col)).select(
            *passthrough_cols, "_outputs.*"
        )

    @cached_property
    def _layers(self) -> dict[str, pa.StructScalar]:
        rows = collect_summary(
            self.layers, "layers in the model", MAX_LAYERS
        ).to_struct_array()
        return {row["layer_name"].as_py(): row for row in rows}

    @cached_property
    def _entries(self) -> pa.Table | None:
        return collect_if_small(
            self.vocabulary.withColumnRenamed("token_index", "token_id")
        )

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(
            self.vocabulary.selectExpr("token", "token_index AS token_id"),
            fetched=self._entries,
        )

    def _shape(self, layer_name: str) -> tuple[int, int]:
        if layer_name not in self._layers:
            raise ValueError(
                f"The model has no layer {layer_name!r}, only {sorted(self._layers)}."
            )
        return (
            self._layers[layer_name]["n_inputs"].as_py(),
            self._layers[layer_name]["n_units"].as_py(),
        )

    def _activation(self, layer_name: str) -> str:
        return self._layers[layer_name]["activation"].as_py()

    def _weights(self, layers: LayerStack) -> Weights:
        rows = {name: self._layers[name] for name, _ in _get_named_layers(layers)}
        return {
            f"{name}/{part}": row[part].values.to_numpy().reshape(-1, len(row["bias"]))
            for name, row in rows.items()
            for part in BidirectionalGru.PARTS
        }


def _get_named_layers(layers: LayerStack) -> list[tuple[str, Dense | BidirectionalGru]]:
    """Return a (name, layer) pair for each row of the layer table. A bidirectional layer has one row per direction."""
    dense_layers = [(layer.name, layer) for layer in layers if isinstance(layer, Dense)]
    return dense_layers + [
        (name, layer)
        for layer in layers
        if isinstance(layer, BidirectionalGru)
        for name in layer.directions
    ]


def _build_layer_table(network: Network) -> pa.Table:
    empty = np.zeros(0, np.float32)
    rows = [
        {
            "layer_name": name,
            "n_inputs": np.int32(layer.n_inputs),
            "n_units": np.int32(layer.n_units),
            "activation": layer.activation,
            **{
                part: network.weights.get(f"{name}/{part}", empty).ravel()
                for part in BidirectionalGru.PARTS
            },
        }
        for name, layer in _get_named_layers(network.layers)
    ]
    return pa.Table.from_pylist(rows)


def _build_embedding_matrix(entries: pa.Table) -> np.ndarray:
    ids = entries["token_id"].to_numpy()
    vectors = (
        entries["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    matrix = np.zeros((ids.max() + 1, vectors.shape[1]), vectors.dtype)
    matrix[ids] = vectors
    return matrix


def _list_parquet_files(folder: Folder, table_name: str) -> list[str]:
    return [
        entry.base_name
        for entry in (folder / f"{table_name}.parquet").entries()
        if entry.extension == "parquet"
    ]
