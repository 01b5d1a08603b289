"""Records of large text files, read by many tasks even where a record spans lines.

Spark splits a text file at a separator, but whether a separator ends a record
depends on all that stands before it: it may lie between quotes or inside a
nested object.  So the pieces are first saved in blocks, each with what it
changes (quotes opened, braces left open); running totals over this small table
tell how each block begins, and then every block is cut into records by itself.
Only records that lie across a cut are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.joins import bounded_broadcast
from tallyspark.session import materialize, work_folder

QUOTE, BACKSLASH, OPEN, CLOSE, LINE = map(ord, '"\\{}\n')
PLACE = ["file", "start", "part"]
BLOCKS = "file string, start long, part long, text binary, quotes long, depth_outside long, depth_quoted long"


class Shape:
    """How records end: at line ends outside quotes, or where the outermost brace closes."""

    def __init__(self, objects: bool):
        self.objects, self.separator = objects, "}" if objects else "\n"

    def scan(self, data: np.ndarray, quoted: int, depth: int) -> tuple[np.ndarray, int, int]:
        """Where records end in ``data``, how many quotes it has and how many braces are open after it."""
        quote = data == QUOTE
        if self.objects and len(slashes := np.flatnonzero(data == BACKSLASH)):
            # A quote after an odd number of backslashes is text.
            runs = np.flatnonzero(np.diff(slashes, prepend=-2) != 1)
            lengths = np.diff(np.r_[runs, len(slashes)])
            after = slashes[runs] + lengths
            quote[after[(lengths % 2 == 1) & (after < len(data))]] = False
        quotes = np.flatnonzero(quote)
        marks = np.flatnonzero((data == OPEN) | (data == CLOSE) if self.objects else data == LINE)
        marks = marks[(quotes.searchsorted(marks) + quoted) % 2 == 0]
        if not self.objects:
            return marks, len(quotes), 0
        closes = data[marks] == CLOSE
        depths = depth + np.cumsum(np.where(closes, -1, 1))
        return marks[closes & (depths == 0)], len(quotes), int(depths[-1]) if len(marks) else depth


def _pack(batches: Iterator[pa.RecordBatch], shape: Shape) -> Iterator[pa.RecordBatch]:
    """Successive pieces of one file split as one block."""
    last, part, end = None, 0, shape.separator.encode()
    for batch in batches:
        size, places = batch.num_rows, [batch.column("file"), batch.column("start")]
        new = [pc.not_equal(c.slice(1), c.slice(0, max(size - 1, 0))).to_numpy(zero_copy_only=False) for c in places]
        cuts = [0, *(np.flatnonzero(new[0] | new[1]) + 1).tolist()] if size else []
        for a, b in zip(cuts, [*cuts[1:], size], strict=True):
            place = tuple(c[a].as_py() for c in places)
            part = part + 1 if place == last else 0
            last = place
            text = end.join([*batch.column("value").slice(a, b - a).to_pylist(), b""])
            data = np.frombuffer(text, np.uint8)
            _, quotes, outside = shape.scan(data, 0, 0)
            row = [*last, part, text, quotes, outside, shape.scan(data, 1, 0)[2] if shape.objects else 0]
            names = [x.split()[0] for x in BLOCKS.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], _arrow_schema())


def _arrow_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, BLOCKS.split(", "))])


def _cut(batches: Iterator[pa.RecordBatch], shape: Shape, header: bool, edges: bool) -> Iterator[pa.RecordBatch]:
    """Records that lie within a block; with ``edges``, what is left of each block before and after them."""
    for batch in batches:
        for i in range(batch.num_rows):
            start, part, text, quoted, depth = (batch.column(c)[i].as_py() for c in ("start", "part", "text", "quoted", "depth"))
            ends, quotes, after = shape.scan(np.frombuffer(text, np.uint8), quoted, depth)
            ends += 1
            begins = np.r_[0, ends]
            if quoted or depth > 0:
                # The first end is that of a record begun before.
                begins = begins[1:]
            elif header and start == part == 0:
                begins = begins[1:]
            if edges:
                head = text[: ends[0]] if (quoted or depth > 0) and len(ends) else None
                tail = text[ends[-1] if len(ends) else 0 :] if (quoted + quotes) % 2 or after > 0 else None
                pieces, last = [head, tail], [True, False]
            else:
                data = pa.py_buffer(text)
                offsets = pa.py_buffer(begins.astype(np.int32).tobytes())
                pieces = pa.StringArray.from_buffers(max(len(begins) - 1, 0), offsets, data)
                last = np.ones(len(pieces), bool)
            place = batch.select(PLACE).take(pa.array([i] * len(pieces), pa.int64()))
            columns = [*place.columns, pa.array(last, pa.bool_()), pa.array(pieces, pa.string()) if edges else pieces]
            yield pa.RecordBatch.from_arrays(columns, names=[*PLACE, "ends", "record"])


def read_records(spark: SparkSession, path: str, objects: bool = False, header: bool = False) -> DataFrame:
    """``file, record``: the text of every record of the files below ``path``.

    By default a record ends at a line end outside double quotes, as in CSV
    files (where a quote within quotes is doubled, and fields that are not
    quoted hold none); ``header`` leaves out the first record of each file.  With
    ``objects`` records are the outermost objects of files that hold a JSON array
    each.  An unfinished record at the end of a file is returned as it is; an
    unfinished array stops the job.

    The files' text is written once to the shared checkpoint folder, so that
    how Spark splits the files is settled for all that follows.
    """
    shape = Shape(objects)
    lines = spark.read.options(lineSep=shape.separator, recursiveFileLookup="true").text(path)
    lines = lines.select(
        F.col("value").cast("binary").alias("value"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    saved = work_folder(spark, "records")
    lines.mapInArrow(lambda batches: _pack(batches, shape), BLOCKS).write.parquet(saved)
    blocks = spark.read.schema(BLOCKS).parquet(saved)

    in_order = Window.partitionBy("file").orderBy("start", "part")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    begun = blocks.select(*PLACE, "quotes", "depth_outside", "depth_quoted")
    begun = begun.withColumn("quoted", F.coalesce(F.sum("quotes").over(before) % 2, F.lit(0)))
    deeper = F.when(F.col("quoted") == 1, F.col("depth_quoted")).otherwise(F.col("depth_outside"))
    begun = begun.withColumn("deeper", deeper).withColumn("depth", F.coalesce(F.sum("deeper").over(before), F.lit(0)))
    begun = begun.withColumn("broken", (F.col("quoted") == 1) | (F.col("depth") > 0))
    # What is left open at the end of a block is a broken record too.  (A file ends with one closing brace too many,
    # as every piece gets its separator back.)
    left_open = ((F.col("quoted") + F.col("quotes")) % 2 == 1) | (F.col("depth") + F.col("deeper") > 0)
    after = (F.col("depth") + F.col("deeper")).alias("after")
    begun = materialize(begun.select(*PLACE, "quoted", "depth", after, (F.col("broken") | left_open).alias("broken")))
    if objects:
        # The brace too many shows that more stands after the last object, as it must.
        last = begun.groupBy("file").agg(F.max_by("after", F.struct("start", "part")).alias("after"))
        if (cut_off := last.where("after != -1").first()) is not None:
            raise ValueError(f"{cut_off.file} ends before its JSON array does")

    def cut(states: DataFrame, edges: bool) -> DataFrame:
        found = blocks.select(*PLACE, "text").join(bounded_broadcast(states.drop("broken", "after")), PLACE)
        schema = "file string, start long, part long, ends boolean, record string"
        return found.mapInArrow(lambda batches: _cut(batches, shape, header, edges), schema)

    whole = cut(begun, False).select("file", "record")
    broken = begun.where("broken")
    if broken.isEmpty():
        return whole
    edges = materialize(cut(broken, True).where("record != ''"))
    # Pieces belong together up to the one that ends a record.
    order = Window.partitionBy("file").orderBy("start", "part", F.col("ends").desc())
    number = F.coalesce(F.sum(F.col("ends").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbers = edges.select(*PLACE, "ends", number.alias("number"))
    pieces = F.sort_array(F.collect_list(F.struct("start", "part", (~F.col("ends")).alias("later"), "record")))
    joined = edges.join(bounded_broadcast(numbers), [*PLACE, "ends"]).groupBy("file", "number").agg(pieces.alias("pieces"))
    return whole.union(joined.select("file", F.array_join(F.transform("pieces", lambda x: x.record), "").alias("record")))
