"""Parse a table of landed files (file_path, content) into records of ten string fields, using each file's header."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions import csv_text
from spendmill.functions.file_names import is_top_level_csv
from spendmill.functions.literals import array_literal
from spendmill.functions.text import strip
from spendmill.operators.skew import Lookup, get_shuffle_partitions
from spendmill.schema import FIELDS
from spendmill.sources.scratch import materialize

# Files are distributed across tasks in chunks of about this many characters.
CHUNK_SIZE = 2**17

# Output columns of `split_into_records` that define record order within a file.
POSITION_COLUMNS = ("offset", "piece_no", "index")


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep only top-level CSV files, which are the ones eligible for loading."""
    return files.filter(is_top_level_csv(F.col("file_path")))


def header_report(files: DataFrame) -> DataFrame:
    """Compare each file's header with the ten required fields, reporting missing, extra and reordered columns."""
    header = F.col("header")
    names = F.col("names")
    required = array_literal(FIELDS)
    is_parseable = (header != "") & ~csv_text.ends_inside_quotes(header)
    present = F.array_intersect(names, required)
    return (
        filter_csv_files(files)
        .select(
            "file_path", csv_text.extract_first_record(F.col("content")).alias("header")
        )
        .withColumn(
            "names", F.when(is_parseable, _header_names(header)).otherwise(F.array())
        )
        .select(
            F.col("file_path").alias("file_name"),
            F.size(names).alias("column_count"),
            F.array_join(F.array_except(required, names), ",").alias("missing_columns"),
            (F.size(names) - F.size(present)).alias("extra_count"),
            (F.size(present) == len(FIELDS)).alias("valid"),
            (present != F.array_intersect(required, names)).alias("reordered"),
        )
    )


def split_into_records(files: DataFrame) -> DataFrame:
    """Return one row per record: file_name, `POSITION_COLUMNS`, the ten string fields and `problem`.

    A non-null `problem` invalidates the whole file. A file or chunk with no records or no valid header produces one
    row with a null index.
    """
    record = F.col("record")
    records = csv_text.records(F.col("piece"))
    data_records = F.slice(
        records, F.when(F.col("piece_no") == 0, 2).otherwise(1), F.octet_length("piece")
    )
    parse_error = F.coalesce(
        "header_problem",
        F.when(csv_text.ends_inside_quotes(record), "a quote never closes"),
        F.when(
            F.size("cells") > F.col("width"), "a record has more fields than the header"
        ),
    )
    field_exprs = [
        f"nullif(get(cells, columns[{index}]), '') AS {field}"
        for index, field in enumerate(FIELDS)
    ]
    return (
        _pieces(files)
        .select("*", F.posexplode_outer(data_records).alias("index", "record"))
        .withColumn("cells", csv_text.fields(record))
        .withColumn("problem", parse_error)
        .selectExpr("file_name", *POSITION_COLUMNS, *field_exprs, "problem")
    )


def parse_valid_records(files: DataFrame) -> DataFrame:
    """Return the records of all well-formed files, numbered by record_no. Malformed files are skipped entirely."""
    records = materialize(split_into_records(filter_csv_files(files)))
    chunk_keys = ["file_name", "offset", "piece_no"]
    file_window = Window.partitionBy("file_name")
    preceding_count = F.sum("records").over(file_window.orderBy(*chunk_keys)) - F.col(
        "records"
    )
    valid_chunks = (
        records.groupBy(*chunk_keys)
        .agg(F.count("index").alias("records"), F.count("problem").alias("problems"))
        .select(
            *chunk_keys,
            preceding_count.alias("earlier"),
            F.sum("problems").over(file_window).alias("problems"),
        )
        .filter("problems = 0")
    )
    valid_records = Lookup(valid_chunks, chunk_keys).join(
        records.filter("index IS NOT NULL")
    )
    return valid_records.selectExpr(
        "file_name", "earlier + index + 1 AS record_no", *FIELDS
    )


def _column_or_default(files: DataFrame, name: str, default: Column) -> Column:
    """Return the column if present, else `default`. Some columns exist only on chunks read from a landing folder."""
    return F.col(name) if name in files.columns else default


def _header_names(header: Column) -> Column:
    return F.transform(csv_text.fields(header), strip)


def _pieces(files: DataFrame) -> DataFrame:
    """Validate each header, split the content into chunks and repartition so large files are parsed in parallel.

    Each chunk carries the header's column count (`width`) and the indices of the ten required fields (`columns`).
    """
    content = F.col("content")
    header = F.col("header")
    names = F.col("names")
    required = array_literal(FIELDS)
    missing = F.array_join(F.array_except(required, names), ", ")
    header_error = (
        F.when(
            content.isNull(),
            _column_or_default(files, "read_problem", F.lit("the file cannot be read")),
        )
        .when(header == "", "the file has no header")
        .when(csv_text.ends_inside_quotes(header), "a quote never closes")
        .when(missing != "", F.concat(F.lit("the header lacks "), missing))
    )
    column_indices = F.transform(
        required, lambda field: F.array_position(names, field).cast("int") - 1
    )
    chunks = F.when(
        F.col("header_problem").isNull(), csv_text.pieces(content, CHUNK_SIZE)
    )
    offset = _column_or_default(files, "offset", F.lit(0).cast("bigint"))
    return (
        files.withColumns(
            {"offset": offset, "header": csv_text.extract_first_record(content)}
        )
        .withColumn("names", _header_names(header))
        .withColumns(
            {
                "header_problem": header_error,
                "width": F.size(names),
                "columns": column_indices,
            }
        )
        .select(
            F.col("file_path").alias("file_name"),
            "offset",
            "header_problem",
            "width",
            "columns",
            F.posexplode_outer(chunks).alias("piece_no", "piece"),
        )
        .repartition(get_shuffle_partitions(files), "file_name", "offset", "piece_no")
    )
