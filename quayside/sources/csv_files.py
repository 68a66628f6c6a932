"""Read and write the price collector's CSV dialect: UTF-8 with a BOM, quotes escaped by doubling.

Input files are loaded into a DataFrame with a ``csv_text`` column and parsed with Spark's regex
functions. Spark's CSV reader pads or truncates ragged records and cannot identify which file has
an invalid header, and both errors must be reported here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from quayside.operators.joins import skew_safe_join, materialize_and_join
from quayside.session import estimate_plan_bytes
from quayside.sources import files
from quayside.sources.scratch import materialize

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
ROWS_PER_FILE = 100_000
BYTES_PER_TASK = 32 << 20
LARGE_FILE_BYTES = 4 << 20
LINES_PER_PIECE = 1000

# Values parsed as null: the empty string and common spreadsheet and pandas null markers.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid recursion on fields of any length.
_OPEN_QUOTE = '"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTE}")?+[^,\r\n]*+'
_RECORD = rf"(?:\A{BYTE_ORDER_MARK})?+(?=[^\r\n])({_FIELD}(?:,{_FIELD})*+)"
_UNCLOSED_QUOTE_LINE = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'

_RUN_KEYS = ("file_id", "block", "run")


def split_records(csv_text: Column) -> Column:
    """Split CSV text into raw records, including the header and skipping blank lines."""
    return regexp_extract_all(coalesce(csv_text, lit("")), lit(_RECORD), 1)


def raw_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def parse_field(at: int) -> Column:
    """Return ``fields[at]`` unquoted, or null if it is a quoted or unquoted null token."""
    null_tokens = (*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS))
    return when(expr(f"fields[{at}] NOT IN {null_tokens}"), unquote(col("fields")[at]))


def classify_header(csv_text: Column, columns: Sequence[str]) -> Column:
    """Compare the header with ``columns`` and return EMPTY, OK, REORDERED or BAD_HEADER."""
    header = _extract_header(csv_text)
    header_names = transform(raw_fields(header), unquote)
    return (
        when(csv_text.isNull() | (header == ""), "EMPTY")
        .when(header_names == lit(list(columns)), "OK")
        .when(sort_array(header_names) == lit(sorted(columns)), "REORDERED")
        .otherwise("BAD_HEADER")
    )


def split_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per data record of files with a valid header, and one per rejected file.

    ``refusal`` is null for a valid record, RAGGED for one with the wrong number of ``fields``,
    and the header status for a rejected file, whose ``record_no`` is null.
    An input row with ``records_before`` is a continuation chunk, numbered from that offset.
    """
    if "records_before" not in files_df.columns:
        files_df = files_df.withColumn("records_before", lit(None).cast("bigint"))
    text = col("csv_text")
    has_valid_header = col("verdict") == "OK"
    records = when(has_valid_header, transform(split_records(text), raw_fields))
    rejection_reason = when(~has_valid_header, col("verdict")).when(
        size("fields") != len(columns), "RAGGED"
    )
    return (
        files_df.withColumn("verdict", classify_header(text, columns))
        .select("*", posexplode_outer(records).alias("at", "fields"))
        .where(coalesce(col("at") > 0, isnull("records_before")))
        .withColumn("record_no", col("at") + zeroifnull("records_before"))
        .select("file_id", "record_no", "fields", rejection_reason.alias("refusal"))
    )


def read_csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory into rows of ``file_id`` (the path) and ``csv_text``.

    Small files are coalesced to avoid producing many small output files. Large files are chunked
    on record boundaries with the header repeated, and ``split_files`` treats the chunks as one file.
    """
    files.require_path(spark, path, "CSV source")
    file_id = col("_metadata.file_path").alias("file_id")
    is_large = col("_metadata.file_size") > LARGE_FILE_BYTES
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    n_bytes = estimate_plan_bytes(files_df)
    small_files_df = files_df.where(~is_large).select(
        file_id, col("value").alias("csv_text")
    )
    small_files_df = small_files_df.coalesce(
        max(n_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    )
    if n_bytes <= LARGE_FILE_BYTES:
        return small_files_df
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).where(
        is_large
    )
    if lines_df.isEmpty():
        return small_files_df
    lines_df = lines_df.select(
        file_id,
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("csv_text"),
    )
    return small_files_df.unionByName(
        _prepend_headers(_group_lines_into_chunks(lines_df)), allowMissingColumns=True
    )


def _group_lines_into_chunks(lines_df: DataFrame) -> DataFrame:
    """Group lines read in parallel into chunks without splitting a quoted field."""
    text, chunk_id = col("csv_text"), col("piece")
    lines_df = materialize(
        lines_df.withColumn("run", expr(f"line div {LINES_PER_PIECE}"))
    )
    sorted_lines = sort_array(collect_list(struct("block", "line", text)))["csv_text"]
    return materialize(
        materialize_and_join(lines_df, _assign_chunk_ids(lines_df), _RUN_KEYS, "inner")
        .groupBy("file_id", chunk_id)
        .agg(array_join(sorted_lines, "\n").alias("csv_text"))
    )


def _prepend_headers(chunks_df: DataFrame) -> DataFrame:
    """Prepend each file's header, taken from its first non-blank chunk, to its later chunks.

    Blank chunks are dropped, except that an entirely blank file keeps its first chunk.
    """
    text = col("csv_text")
    join_keys = ["file_id", "piece"]
    n_records = col("n")
    offset = col("before")
    # The line reader already stripped the BOM. A leading blank line preserves any other BOM as data.
    blank_line = lit("")
    chunks_df = chunks_df.withColumn("csv_text", concat_ws("\n", blank_line, text))
    file_window = Window.partitionBy("file_id")
    offsets_df = materialize(
        chunks_df.select(*join_keys, regexp_count(text, lit(_RECORD)).alias("n"))
        .withColumn(
            "before", F.sum(n_records).over(file_window.orderBy("piece")) - n_records
        )
        .withColumn("total", F.sum(n_records).over(file_window))
        .where("n > 0 OR (total = 0 AND piece = 0)")
    )
    joined_df = skew_safe_join(chunks_df, offsets_df, join_keys, "inner")
    headers_df = joined_df.where(offset == 0).select(
        "file_id", _extract_header(text).alias("header")
    )
    return materialize_and_join(joined_df, headers_df, ["file_id"]).select(
        "file_id",
        concat_ws("\n", blank_line, when(offset > 0, col("header")), text).alias(
            "csv_text"
        ),
        when(offset > 0, offset - 1).alias("records_before"),
    )


def _assign_chunk_ids(lines_df: DataFrame) -> DataFrame:
    """Assign a chunk ID (``piece``) to each run of lines, splitting only outside quoted fields.

    A line resets the quote state if it ends in the same state whether or not it starts in quotes.
    After a reset, each line that would leave a field open toggles the state. A quote that is never
    closed is literal text, so a file can be split anywhere after its last unpaired quote.
    """
    text, line_id = col("csv_text"), col("line")
    toggles_state = text.contains('"') & text.rlike(_UNCLOSED_QUOTE_LINE)
    resets_state = text.contains('"') & (
        toggles_state == concat(lit('"'), text).rlike(_UNCLOSED_QUOTE_LINE)
    )
    runs_df = lines_df.groupBy(*_RUN_KEYS).agg(
        F.max(when(resets_state, line_id).otherwise(-1)).alias("settled_at"),
        collect_list(when(toggles_state, line_id)).alias("turns"),
        bool_or(replace(text, lit('""')).contains('"')).alias("unpaired"),
    )
    file_window = Window.partitionBy("file_id").orderBy("block", "run")
    since_reset_window = Window.partitionBy("file_id", "n_settled").orderBy(
        "block", "run"
    )
    n_toggles = size(
        F.filter("turns", lambda toggle_line: toggle_line >= col("settled_at"))
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    n_unpaired = count_if("unpaired")
    is_past_last_quote = n_unpaired.over(file_window) == n_unpaired.over(
        Window.partitionBy("file_id")
    )
    return (
        runs_df.withColumn(
            "n_settled", count_if(col("settled_at") >= 0).over(file_window)
        )
        .withColumn(
            "closed",
            (F.sum(n_toggles).over(since_reset_window) % 2 == 0) | is_past_last_quote,
        )
        .select(*_RUN_KEYS, count_if("closed").over(preceding_window).alias("piece"))
    )


def _extract_header(csv_text: Column) -> Column:
    return regexp_extract(csv_text, _RECORD, 1)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that each start with a BOM and a header.

    Spark has no BOM option, so it is prepended to the first column name. Rows per file are
    capped because files with quoted line breaks are not splittable.
    """
    first_col, *other_cols = rows.columns
    rows.toDF(BYTE_ORDER_MARK + first_col, *other_cols).write.mode("overwrite").options(
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. Column names and order come from the file headers."""
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=True, lineSep="\n")
    column_types = {field.name: field.dataType for field in schema}
    return raw_df.select(
        [raw_df[name].cast(column_types.get(name, "string")) for name in raw_df.columns]
    )
