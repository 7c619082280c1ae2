"""Raw archive files: lines of compressed or plain text -> one record per game, in file order.

Each task cuts the lines of its own part of a file into games as they stream
by, and numbers them. A small table of counts per part gives every game its
place in the file, so no file is sorted. What a part holds before its first
game belongs to the last game of the parts before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knightwatch.io import path_exists, scratch_dir

RECORD_SCHEMA = "record_id bigint, archive_file string, record_seq bigint, pgn string"
_GAME_START = r"^[\s\x{FEFF}]*\[Event "
_OUTSIDE = r"^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+\z"
_PIECES_AT_ONCE = 500


def _cut_games(batches: Iterator) -> Iterator:
    """Consecutive lines -> pieces (archive_file, part, local, text); piece 0 precedes the part's first game."""
    import pyarrow as pa
    import pyarrow.compute as pc

    done: list[tuple] = []
    place, local, lines = None, 0, []

    def table() -> pa.RecordBatch:
        rows = [dict(zip(("archive_file", "part", "local", "text"), row)) for row in done]
        done.clear()
        return pa.RecordBatch.from_pylist(rows, pa.schema(
            [("archive_file", pa.string()), ("part", pa.int64()), ("local", pa.int64()), ("text", pa.string())]))

    for batch in batches:
        text, names, parts = batch.column("line"), batch.column("archive_file"), batch.column("part").to_numpy()
        name = names.dictionary_encode().indices.to_numpy()
        starts = pc.match_substring_regex(text, _GAME_START).to_numpy(zero_copy_only=False)
        moved = np.concatenate(([True], (np.diff(name) != 0) | (np.diff(parts) != 0)))
        cuts = np.flatnonzero(starts | moved).tolist()
        for first, end in zip(cuts, [*cuts[1:], len(text)]):
            here = (names[first].as_py(), int(parts[first]))
            if here != place or starts[first]:
                if lines:
                    done.append((*place, local, "\n".join(lines)))
                place, local, lines = here, int(starts[first]) + (local if here == place else 0), []
            lines += text.slice(first, end - first).to_pylist()
            if len(done) >= _PIECES_AT_ONCE:
                yield table()
    if lines:
        done.append((*place, local, "\n".join(lines)))
    if done:
        yield table()


def read_archive_files(spark: SparkSession, folder: str, file_names: list[str]) -> DataFrame:
    """Raw PGN archive files -> one record per game, in the archive table's shape.

    A game starts at a line that begins with ``[Event ``, after any white space
    or byte order mark, and ends before the next one; text before a file's first
    game is dropped. The text is unchanged but for white space and byte order
    marks around it. Compressed files (by extension, through the Hadoop codecs)
    and plain files work alike. A listed file that does not exist is skipped; a
    file that is cut or corrupt keeps the games read before the break. Invalid
    UTF-8 is replaced. ``record_seq`` counts the games of a file from 1;
    ``record_id`` is a 64-bit hash of file and count.
    """
    paths = [p for p in (f"{folder.rstrip('/')}/{name}" for name in file_names) if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], RECORD_SCHEMA)
    lines = spark.read.option("lineSep", "\n").option("ignoreCorruptFiles", "true").text(paths).select(
        F.make_valid_utf8("value").alias("line"), F.col("_metadata.file_name").alias("archive_file"),
        F.col("_metadata.file_block_start").alias("part"))
    path = scratch_dir(spark, "archive_files")
    lines.mapInArrow(_cut_games, "archive_file string, part long, local long, text string").write.parquet(path)
    pieces = spark.read.parquet(path)

    earlier = Window.partitionBy("archive_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy("archive_file", "part").agg(F.max("local").alias("games")).select(
        "archive_file", "part", F.coalesce(F.sum("games").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["archive_file", "part"]).withColumn("record_seq", F.col("before") + F.col("local"))
    # at most one piece a part; a game cut more than once gets its pieces in order
    rest = placed.filter("local = 0 and record_seq > 0").groupBy("archive_file", "record_seq").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "text"))), lambda p: p["text"]), "\n").alias("rest"))
    text = F.concat_ws("\n", "text", "rest")
    return placed.filter("local > 0").join(rest, ["archive_file", "record_seq"], "left").select(
        F.xxhash64("archive_file", "record_seq").alias("record_id"), "archive_file", "record_seq",
        F.regexp_replace(text, _OUTSIDE, "").alias("pgn"))
