"""Tables kept in one folder per partition value, such as ``platform=p/task_id=1-0``.

A table by crawl task has about as many folders as tasks, each with few rows, so what a folder costs
decides how long it takes to write. Spark's writers prepare each folder twice and leave it to one
process to move them all into place. Here each task puts its folders into place by itself: a file
appears under its name when it is complete, and the next one of that name replaces it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.session import cut_lineage
from threadscope.sources.folders import open_folder

#: What Spark percent-encodes in the names of partition folders.
ENCODED = re.compile(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]")
#: The folder of null, and of an empty text.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(columns: Sequence[str], values: Sequence[str | None]) -> str:
    """The path of a partition below its table, as Spark names and reads it."""
    def encoded(text: str) -> str:
        return ENCODED.sub(lambda c: f"%{ord(c[0]):02X}", text)
    return "/".join(f"{encoded(c)}={encoded(v) if v else NO_VALUE}" for c, v in zip(columns, values, strict=True))


def _write_text(out: pa.NativeFile, parts: Iterator[pa.RecordBatch]) -> None:
    for part in parts:
        lines = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), pc.fill_null(part.column(0), ""))
        out.write(pc.binary_join(lines, "\n")[0].as_buffer())
        out.write(b"\n")


def _write_parquet(out: pa.NativeFile, parts: Iterator[pa.RecordBatch]) -> None:
    first = next(parts)
    with pq.ParquetWriter(out, first.schema, store_schema=False) as writer:
        writer.write_batch(first)
        for part in parts:
            writer.write_batch(part)


FORMATS: dict[str, tuple[str, Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None]]] = {
    "text": ("part-00000.txt", _write_text), "parquet": ("part-00000.parquet", _write_parquet)}


def _parts(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of rows with equal partition values: the values, and the other columns."""
    for batch in batches:
        ends = {end for c in columns for end in pc.run_end_encode(batch.column(c)).run_ends.to_pylist()}
        rows = batch.drop_columns(columns)
        for start, end in pairwise([0, *sorted(ends)]):
            yield tuple(batch.column(c)[start].as_py() for c in columns), rows.slice(start, end - start)


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], kind: str) -> None:
    """Writes ``df`` as ``text`` or ``parquet``, one file per partition value; partitions without rows in
    ``df`` stay as they are.

    A folder that holds files of other names, left by another writer, is replaced by Spark.
    """
    columns, (file_name, write_rows) = list(partition_cols), FORMATS[kind]
    texts = {c: F.col(c).cast("string") for c in columns}
    keyed = df.withColumns({c: F.when(text != "", text) for c, text in texts.items()})  # one folder, so one key
    files, root = open_folder(path)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(path)
        for values, parts in groupby(_parts(batches, columns), key=lambda part: part[0]):
            folder = f"{root}/{partition_folder(columns, values)}"
            found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
            if any(f.base_name != file_name and f.base_name[0] not in "._" for f in found):
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.string()) for v in values], columns)
                continue
            files.create_dir(folder)
            unfinished = f"{folder}/_{uuid.uuid4().hex}"
            with files.open_output_stream(unfinished, compression=None, buffer_size=1 << 20) as out:
                write_rows(out, (rows for _, rows in parts))
            files.move(unfinished, f"{folder}/{file_name}")

    dealt = keyed.repartition(*columns).sortWithinPartitions(*columns)
    left = cut_lineage(dealt.mapInArrow(write, ", ".join(f"`{c}` string" for c in columns)))
    if not left.isEmpty():
        left = left.toDF(*(f"_left_{c}" for c in columns))
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_left_{c}")) for c in columns))
        (keyed.join(left, same, "left_semi").repartition(*columns)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).format(kind).save(path))
