"""Landing folder I/O: executors write fetched exports and read the files that a load needs.

Spark's file sources skip empty files and names that start with "_" or ".", and fail the whole job on one unreadable
file. A load must report each of these cases, so tasks open the files directly through Arrow's file systems.
"""

import hashlib
import os
import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmill.functions import csv_text
from spendmill.sources.folders import Folder
from spendmill.sources.scratch import materialize

# Parsing needs about ten times the chunk size in memory, which at this size still fits Spark's default heap.
CHUNK_BYTES = 4 * 2**20

# A chunk exceeds CHUNK_BYTES only by its last record. Anything over this limit may not fit in a Java string.
_LONGEST_TEXT = 2**30


class LandingFolder:
    """A folder accessible to all executors. A path without a scheme resolves to Hadoop's default file system."""

    def __init__(self, spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES):
        self.spark = spark
        self.path = Folder(spark, path).path
        self._piece_bytes = chunk_bytes
        self._files, self._root = fs.FileSystem.from_uri(
            re.sub("^s3a:", "s3:", self.path.removeprefix("file:"))
        )

    def listing(self) -> DataFrame:
        """Return file_path, landed_at and size_bytes of top-level files. One task lists them without opening them."""
        filesystem, root = self._files, self._root
        if filesystem.get_file_info(root).type != fs.FileType.Directory:
            raise FileNotFoundError(f"There is no folder at {self.path}")

        def list_files(_):
            entries = [
                entry
                for entry in filesystem.get_file_info(fs.FileSelector(root))
                if entry.is_file
            ]
            columns = {
                "file_path": pa.array(
                    [entry.base_name for entry in entries], pa.string()
                ),
                "landed_at": pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
                ),
                "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
            }
            yield from pa.table(columns).to_batches(10_000)

        seed_df = self.spark.range(1, numPartitions=1)
        return materialize(
            seed_df.mapInArrow(
                list_files, "file_path string, landed_at timestamp, size_bytes bigint"
            )
        )

    def write(self, files_df: DataFrame) -> DataFrame:
        """Write each row's `content` byte for byte under its `file_name`, and return the other columns.

        Each file is written atomically, so task retries and reruns are safe.
        """
        filesystem, root = self._files, self._root
        filesystem.create_dir(root)

        def write_files(batches):
            for batch in batches:
                for name, content in zip(
                    batch["file_name"].to_pylist(), batch["content"]
                ):
                    if "/" in name:
                        raise ValueError(
                            f"A landed file's name cannot hold a slash: {name!r}"
                        )
                    temp_path = f"{root}/.{os.urandom(12).hex()}.part"
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(content.as_py().encode())
                    filesystem.move(temp_path, f"{root}/{name}")
                yield batch.drop_columns("content")

        return materialize(
            files_df.mapInArrow(write_files, files_df.drop("content").schema)
        )

    def digests(self, files_df: DataFrame) -> DataFrame:
        """Return file_path and the SHA-256 `digest` of each file. The digest is null if the file cannot be opened."""
        filesystem, root = self._files, self._root

        def sha256(name):
            try:
                with filesystem.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    return hashlib.file_digest(stream, "sha256").hexdigest()
            except (FileNotFoundError, PermissionError):
                return None

        def hash_files(batches):
            for batch in batches:
                yield batch.append_column(
                    "digest",
                    pa.array(map(sha256, batch["file_path"].to_pylist()), pa.string()),
                )

        return self._dealt_out(files_df.select("file_path")).mapInArrow(
            hash_files, "file_path string, digest string"
        )

    def read(self, files_df: DataFrame) -> DataFrame:
        """Return file_path, offset and content of each file. If content is null, `read_problem` gives the reason.

        Large files are split into chunks that are read in parallel. Each chunk is a standalone CSV: the file's
        header followed by complete records starting at byte `offset`.
        """
        files_df = materialize(files_df.select("file_path", "size_bytes"))
        start = F.col("cut")
        is_large = F.col("size_bytes") > self._piece_bytes
        small_df = self._read_lines(
            files_df.filter(~is_large), F.lit(0), F.col("size_bytes")
        )
        small_df = small_df.select(
            "file_path", "offset", F.col("text").alias("content"), "read_problem"
        )
        large_df = files_df.filter(is_large)
        if large_df.isEmpty():
            return small_df

        end = F.lead(start).over(Window.partitionBy("file_path").orderBy(start))
        splits_df = materialize(
            self._record_starts(large_df).withColumn(
                "next_cut", F.coalesce(end, "size_bytes")
            )
        )
        has_header = start == F.col("header_cut")
        header_chunks_df = self._read_lines(
            splits_df.filter(has_header), start, F.col("next_cut")
        )
        headers_df = header_chunks_df.select(
            "file_path", csv_text.extract_first_record(F.col("text")).alias("header")
        )
        chunks_df = self._read_lines(
            splits_df.join(headers_df, "file_path"), start, F.col("next_cut")
        )
        header = F.coalesce(F.when(~has_header, F.col("header")), F.lit(""))
        content = F.when(start == 0, F.col("text")).otherwise(
            F.concat(header, F.lit("\n"), "text")
        )
        # If the header chunk is unreadable, keep only that chunk to report the error for the file.
        chunks_df = chunks_df.filter(has_header | F.col("header").isNotNull())
        return small_df.unionByName(
            chunks_df.select(
                "file_path", "offset", content.alias("content"), "read_problem"
            )
        )

    def _record_starts(self, large_df: DataFrame) -> DataFrame:
        """Return `cut`, the byte offset of the first record that starts in each block of a large file.

        Blank blocks before the header are skipped. `header_cut` is the `cut` of the block containing the header.

        A block's first line may be inside a quoted field, which depends on the preceding blocks. Each block is
        therefore scanned for both initial quote states, and a window over the resulting flags resolves the actual one.
        """
        block_offsets = F.sequence(
            F.lit(0), F.col("size_bytes") - 1, F.lit(self._piece_bytes)
        )
        blocks_df = large_df.withColumn("block", F.explode(block_offsets))
        blocks_df = self._read_lines(
            blocks_df, F.col("block"), F.col("block") + self._piece_bytes
        )

        text = F.coalesce("text", F.lit(""))
        unquoted_text = F.when(
            F.col("block") == 0, F.regexp_replace(text, r"\A\uFEFF", "")
        ).otherwise(text)
        quoted_text = F.concat(F.lit('"'), text)
        scanned_df = blocks_df.select(
            "file_path",
            "size_bytes",
            "block",
            "offset",
            F.octet_length(text).alias("length"),
            (F.col("text").isNull() | unquoted_text.rlike(r"[^ \t\r\n]")).alias(
                "is_filled"
            ),
            F.octet_length(csv_text.extract_first_record(quoted_text)).alias(
                "rest_of_record"
            ),
            csv_text.ends_inside_quotes(unquoted_text).cast("int").alias("opens"),
            csv_text.ends_inside_quotes(quoted_text).cast("int").alias("stays_open"),
        )

        # Each block either resets the quote state regardless of earlier blocks, preserves it or toggles it.
        file_window = Window.partitionBy("file_path").orderBy("block")
        opens = F.col("opens")
        stays_open = F.col("stays_open")
        flips = F.col("flips")
        last_reset = F.last(
            F.when(opens == stays_open, opens + flips), ignorenulls=True
        ).over(file_window)
        record_start = F.when(
            F.lag("ends_open", 1, 0).over(file_window) == 0, F.col("offset")
        ).when(
            F.col("rest_of_record") <= F.col("length"),
            F.col("offset") + F.col("rest_of_record"),
        )
        header_start = F.min(F.when(F.col("is_filled"), F.col("offset"))).over(
            Window.partitionBy("file_path")
        )
        return (
            scanned_df.withColumn(
                "flips", F.count_if(opens > stays_open).over(file_window)
            )
            .withColumn("ends_open", (F.coalesce(last_reset, F.lit(0)) + flips) % 2)
            .select(
                "file_path",
                "size_bytes",
                record_start.alias("cut"),
                F.zeroifnull(header_start).alias("header_cut"),
            )
            .filter("header_cut <= cut AND cut < size_bytes")
            .distinct()
        )

    def _read_lines(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Add the `offset` and `text` of the lines starting in the byte range [start, end), or a `read_problem`."""
        filesystem = self._files
        root = self._root
        batch_bytes = self._piece_bytes
        max_text_bytes = _LONGEST_TEXT
        added = pa.schema(
            {"offset": pa.int64(), "text": pa.string(), "read_problem": pa.string()}
        )

        def find_line_start(file, position):
            while 0 < position < file.size():
                buffer = file.read_at(2**16, position - 1)
                if line_end := re.search(rb"[\r\n]", buffer):
                    return position + line_end.start()
                position += 2**16
            return min(position, file.size())

        def read_range(name, start_offset, end_offset):
            try:
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    start_offset, end_offset = find_line_start(
                        file, start_offset
                    ), find_line_start(file, end_offset)
                    if end_offset - start_offset > max_text_bytes:
                        return (
                            start_offset,
                            None,
                            "a quote never closes, or a record is too long to hold",
                        )
                    return (
                        start_offset,
                        file.read_at(end_offset - start_offset, start_offset).decode(),
                        None,
                    )
            except (FileNotFoundError, PermissionError, UnicodeDecodeError):
                return start_offset, None, "the file cannot be read"

        def read_ranges(batches):
            for batch in batches:
                ranges = zip(
                    *batch.select(["file_path", "start", "end"]).to_pydict().values()
                )
                results, buffered_size = [], 0
                for i, file_range in enumerate(ranges, 1):
                    results.append(read_range(*file_range))
                    buffered_size += len(results[-1][1] or "")
                    if buffered_size >= batch_bytes or i == len(batch):
                        columns = [
                            *batch[i - len(results) : i].columns,
                            *map(pa.array, zip(*results), added.types),
                        ]
                        yield pa.record_batch(columns, batch.schema.names + added.names)
                        results, buffered_size = [], 0

        ranges_df = self._dealt_out(
            df.withColumns({"start": start.cast("bigint"), "end": end.cast("bigint")})
        )
        schema = f"{ranges_df.schema.toNullable().toDDL()}, offset bigint, text string, read_problem string"
        return ranges_df.mapInArrow(read_ranges, schema).drop("start", "end")

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        """Repartition to parallelize reads. Paths and ranges are so small that Spark would otherwise use one task."""
        return df.repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), *df.columns
        )
