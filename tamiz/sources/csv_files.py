"""Parse labelled CSV files whose encoding, delimiter and column names differ from file to file.

Spark's CSV reader uses one dialect for all files and cannot number records or reject a whole file,
so the files are read as rows of (`file_id`, `file_name`, `raw_bytes`) and parsed with built-in
functions. This needs no shuffle and also works on streams.

Records end at LF, CRLF or CR, and empty lines are skipped. A field that starts with a double quote
runs to its closing quote, and a doubled quote is an escaped quote; characters after the closing quote
are appended. Other quotes and backslashes are literal, and whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.text import strip_whitespace
from tamiz.sources.files import Folder
from tamiz.sources.stored_table import iter_current_parts, write_part

# Accepted names for the text and label columns, in English and Spanish.
TEXT_ALIASES = (
    "text",
    "tweet",
    "sentence",
    "content",
    "tweet_text",
    "mensaje",
    "texto",
    "comentario",
    "contenido",
)
LABEL_ALIASES = (
    "target",
    "hs",
    "label",
    "class",
    "y",
    "category",
    "intensidad",
    "resultado",
    "etiqueta",
    "clase",
    "categoria",
)
# Candidate delimiters, in order of precedence.
DELIMITERS = (";", ",", "\t", "|")
# Field values that are parsed as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Regex templates in which %1$s is the delimiter and %2$d is a field count. They avoid backtracking,
# so matching takes linear time and constant stack space regardless of field length.
QUOTED_PATTERN = r'"(?>[^"]*)(?:""[^"]*)*+"'
FIELD_PATTERN = rf'(?:{QUOTED_PATTERN}|(?!"))(?>[^%1$s\r\n]*)'
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:[%1$s]{FIELD_PATTERN})*+(?![^\r\n])"
# Matches the first line, plus the rest of the file if that line contains a quote, since the header may then be multiline.
_HEADER_PREFIX_PATTERN = r'\A[\r\n]*([^"\r\n]*(?:"(?s:.*))?)'
_HEADER_PATTERN = rf"\A({RECORD_PATTERN})"
_DELIMITED_FIELD_PATTERN = rf"({FIELD_PATTERN})[%1$s]"
_NTH_FIELD_PATTERN = rf"\A(?:{FIELD_PATTERN}[%1$s]){{%2$d}}+({FIELD_PATTERN})"
# Captures a well-formed record; otherwise consumes the rest of the file and captures nothing.
_NEXT_RECORD_PATTERN = rf"\G[\r\n]*+(?:((?=[^\r\n]){FIELD_PATTERN}(?:[%1$s]{FIELD_PATTERN}){{0,%2$d}}+)(?![^\r\n])|(?s:.+))"
# Matches a segment of a quoted field, ending with an escaped quote or with the closing quote and any trailing text.
_QUOTED_SEGMENT_PATTERN = r'(?:\A"|\G)([^"]*)"("|(?s:.*))'

FIRST_MALFORMED_INDEX_EXPR = (
    "if(try_element_at(records, -1) = '', size(records) - 1, null)"
)
RECORDS_PER_EXPORTED_FILE = 100_000


def _sql_string_list(values: Sequence[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _unquote_sql(field: str) -> str:
    return f"""if(startswith({field}, '"'), regexp_replace({field}, r'{_QUOTED_SEGMENT_PATTERN}', '$1$2'), {field})"""


def decode_raw_bytes(is_utf8: str, is_file_start: str = "true") -> Column:
    """Decode `raw_bytes` as UTF-8, stripping any byte order mark at the start of a file, or else as Latin-1."""
    strip_bom_expr = f"if({is_file_start} AND startswith(raw_bytes, X'EFBBBF'), substring(raw_bytes, 4), raw_bytes)"
    return F.expr(
        f"coalesce(if({is_utf8}, string({strip_bom_expr}), decode(raw_bytes, 'ISO-8859-1')), '')"
    )


def decode_files(files_df: DataFrame) -> DataFrame:
    """Replace `raw_bytes` with `encoding` and `content`. Fall back to Latin-1 unless the whole file is valid UTF-8."""
    encoding_expr = "if(coalesce(is_valid_utf8(string(raw_bytes)), true), 'utf-8', 'latin-1') AS encoding"
    return (
        files_df.selectExpr("*", encoding_expr)
        .withColumn("content", decode_raw_bytes("encoding = 'utf-8'"))
        .drop("raw_bytes")
    )


def read_headers(files_df: DataFrame) -> DataFrame:
    """Detect each file's `delimiter`: the first that splits the header of `content` into a text and a label column.

    Also adds the normalised `column_names` and the leftmost `text_column` and `label_column`. All four
    are null if no delimiter matches; `names_found` then holds the most likely parse of the header,
    and `is_empty` indicates whether the header is missing.
    """
    header_expr = (
        f"regexp_extract(_opening, format_string(r'{_HEADER_PATTERN}', delimiter))"
    )
    fields_expr = f"regexp_extract_all({header_expr} || delimiter, format_string(r'{_DELIMITED_FIELD_PATTERN}', delimiter))"
    delimiters_expr = f"array({_sql_string_list(DELIMITERS)})"
    candidate_headers = F.expr(
        f"transform({delimiters_expr}, delimiter -> transform({fields_expr}, field -> {_unquote_sql('field')}))"
    )
    dialects_expr = f"""
        zip_with({delimiters_expr}, _readings, (delimiter, names) -> named_struct(
            'delimiter', delimiter,
            'column_names', names,
            'text_column', get(filter(names, name -> name IN ({_sql_string_list(TEXT_ALIASES)})), 0),
            'label_column', get(filter(names, name -> name IN ({_sql_string_list(LABEL_ALIASES)})), 0)))"""
    valid_dialects_expr = f"filter({dialects_expr}, dialect -> dialect.text_column IS NOT NULL AND dialect.label_column IS NOT NULL)"
    widest_header_expr = "array_max(transform(_readings, names -> named_struct('size', size(names), 'names', names))).names"
    normalised_headers = F.transform(
        candidate_headers,
        lambda names: F.transform(names, lambda name: F.lower(strip_whitespace(name))),
    )
    return (
        files_df.selectExpr(
            "*", f"regexp_extract(content, r'{_HEADER_PREFIX_PATTERN}') AS _opening"
        )
        .withColumn("_readings", normalised_headers)
        .selectExpr("*", f"get({valid_dialects_expr}, 0) AS _dialect")
        .selectExpr(
            *files_df.columns,
            "_dialect.*",
            f"{widest_header_expr} AS names_found",
            "_opening = '' AS is_empty",
        )
    )


def split_records() -> Column:
    """Split `content` into records using the detected dialect. A trailing empty element marks a malformed record."""
    pattern = (
        f"format_string(r'{_NEXT_RECORD_PATTERN}', delimiter, size(column_names) - 1)"
    )
    return F.expr(
        f"if(delimiter IS NULL, array(), regexp_extract_all(content, {pattern}))"
    )


def file_status_columns(first_malformed_index: str) -> dict[str, Column]:
    """Build the columns for a file's `status` and, unless that is 'ok', the `reason` it was rejected."""
    missing_columns_reason = (
        f"format_string('Found columns [%s]; expected one of [{', '.join(TEXT_ALIASES)}] for the text "
        f"and one of [{', '.join(LABEL_ALIASES)}] for the label.', array_join(names_found, ', '))"
    )
    malformed_reason = f"format_string('Record %d leaves a quote open or has more fields than the header.', {first_malformed_index})"

    def build_case_when(*values: str) -> Column:
        conditions = (
            "is_empty",
            "delimiter IS NULL",
            f"{first_malformed_index} IS NOT NULL",
            "true",
        )
        return F.expr(
            f"CASE {' '.join(f'WHEN {condition} THEN {value}' for condition, value in zip(conditions, values))} END"
        )

    return {
        "status": build_case_when(
            "'empty'", "'missing_columns'", "'malformed'", "'ok'"
        ),
        "reason": build_case_when(
            "'The file has no header.'",
            missing_columns_reason,
            malformed_reason,
            "null",
        ),
    }


def explode_records(
    files_df: DataFrame,
    passthrough_columns: Sequence[str],
    keep: Sequence[str],
    offset: str = "0L",
) -> DataFrame:
    """Explode the `records` array into entries (see `scan_files`). The input must have the header and status columns."""
    source_by_alias = {
        "text": "text_column",
        "raw_label": "label_column",
        **{f"`{name}`": f"'{name}'" for name in keep},
    }
    pattern_exprs = (
        f"""if(array_contains(column_names, {name}),
               format_string(r'{_NTH_FIELD_PATTERN}', delimiter, array_position(column_names, {name}) - 1), null) AS {alias}"""
        for alias, name in source_by_alias.items()
    )
    is_missing_sql = (
        f"record_no = 0 OR {{}} IN ({_sql_string_list(MISSING_MARKERS)})".format
    )
    file_columns = [*passthrough_columns, "status", "reason"]
    entry_columns = [*file_columns, "record_no"]
    return (
        files_df.selectExpr(
            *file_columns, "records", f"{offset} AS _offset", *pattern_exprs
        )
        .selectExpr(
            "*",
            "posexplode_outer(if(status = 'ok', records, null)) AS (_position, _record)",
        )
        .selectExpr("*", "_offset + coalesce(_position, 0) AS record_no")
        .selectExpr(
            *entry_columns,
            *(
                f"regexp_extract(_record, {alias}) AS {alias}"
                for alias in source_by_alias
            ),
        )
        .selectExpr(
            *entry_columns,
            *(f"{_unquote_sql(alias)} AS {alias}" for alias in source_by_alias),
        )
        .selectExpr(
            *entry_columns,
            *(
                f"if({is_missing_sql(alias)}, null, {alias}) AS {alias}"
                for alias in source_by_alias
            ),
        )
    )


def scan_files(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse whole files into entries: one row per file, with `record_no` 0, and one row per loadable record.

    Every entry has its file's other columns, `status` and `reason`. The status is 'ok', 'empty',
    'missing_columns' or 'malformed'; only 'ok' files produce records. Records are numbered from 1 and have
    `text`, `raw_label` and the columns named in `keep`, null where missing.
    """
    parsed_df = read_headers(decode_files(files_df)).withColumn(
        "records", split_records()
    )
    validated_df = parsed_df.withColumns(
        file_status_columns(FIRST_MALFORMED_INDEX_EXPR)
    )
    return explode_records(validated_df, files_df.drop("raw_bytes").columns, keep)


def filter_records(entries_df: DataFrame) -> DataFrame:
    """Return only the data records, dropping the file-level entries and status columns."""
    return entries_df.filter("record_no > 0").drop("status", "reason")


def get_rejected_files(entries_df: DataFrame) -> DataFrame:
    """Return the rejected files with their `status` and `reason`, rebalanced to avoid writing many small files."""
    return (
        entries_df.filter("status != 'ok'")
        .select("file_id", "file_name", "status", "reason")
        .hint("rebalance")
    )


def write_csv_folder(df: DataFrame, path: str) -> str:
    """Write `df` as UTF-8, semicolon-separated CSV files with headers, so that text values round-trip unchanged.

    Each export goes into a new numbered subfolder of `path` that supersedes earlier exports. Returns that subfolder's path.
    """

    def write_csv(part_folder: Folder) -> dict:
        df.write.option("maxRecordsPerFile", RECORDS_PER_EXPORTED_FILE).csv(
            part_folder.path,
            sep=";",
            header=True,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return {"columns": df.columns}

    folder = Folder.at(df.sparkSession, path)
    write_part(folder, write_csv)
    return next(iter_current_parts(folder)).folder.path
