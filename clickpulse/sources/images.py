"""Labelled images from IDX files (the 28 x 28 grey-scale format of digit and
clothing image sets).

An image file holds a 16-byte header (magic 2051, count, rows, columns, all
4-byte big-endian) and then one byte per pixel; its label file holds an
8-byte header (magic 2049, count) and one byte per label. A data set may be
cut into shards: ``images-<name>.idx`` pairs with ``labels-<name>.idx``.

Each file is cut into rows inside one task with NumPy (Spark reads files
whole, up to 2 GB each), so shards spread over the executors; image and label
rows meet in a join on (shard, index).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049

_CUT_SCHEMA = T.StructType([
    T.StructField("shard", T.StringType()), T.StructField("idx", T.LongType()),
    T.StructField("label", T.IntegerType()), T.StructField("features", T.ArrayType(T.FloatType())),
])


def _cutter(scale: str):
    """Self-contained batch function: file rows in, one row per image or label out."""
    def cut(batches):
        import os
        import re

        import numpy as np
        import pyarrow as pa

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                name = os.path.basename(path)
                m = re.fullmatch(r"(images|labels)-(.+)\.idx", name)
                if m is None or content is None:
                    continue
                kind, shard = m.group(1), m.group(2)
                words = 4 if kind == "images" else 2
                head = np.frombuffer(content[:4 * words], dtype=">i4") if len(content) >= 4 * words else []
                if kind == "images":
                    if len(head) < 4 or head[0] != IMAGE_MAGIC:
                        raise ValueError(f"{path}: not an IDX image file")
                    n, size = int(head[1]), int(head[2]) * int(head[3])
                    pixels = np.frombuffer(content, dtype=np.uint8, offset=16, count=n * size)
                    x = pixels.astype(np.float32) / np.float32(255.0)
                    if scale == "signed":
                        x = x * np.float32(2.0) - np.float32(1.0)
                    feats = pa.FixedSizeListArray.from_arrays(pa.array(x), size).cast(pa.list_(pa.float32()))
                    labels = pa.nulls(n, pa.int32())
                else:
                    if len(head) < 2 or head[0] != LABEL_MAGIC:
                        raise ValueError(f"{path}: not an IDX label file")
                    n = int(head[1])
                    labels = pa.array(np.frombuffer(content, dtype=np.uint8, offset=8, count=n).astype(np.int32))
                    feats = pa.nulls(n, pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * n, pa.string()), pa.array(np.arange(n, dtype=np.int64)),
                     labels, feats], names=["shard", "idx", "label", "features"])
    return cut


def read_idx_images(spark: SparkSession, folder: str, scale: str = "unit") -> DataFrame:
    """Rows (shard, idx, label, features) with pixels scaled to [0, 1]
    (``unit``) or [-1, 1] (``signed``). Images without a label are dropped."""
    if scale not in ("unit", "signed"):
        raise ValueError(f"unknown scale {scale!r}")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.idx").load(folder) \
        .select("path", "content")
    rows = files.mapInArrow(_cutter(scale), _CUT_SCHEMA)
    images = rows.filter(F.col("features").isNotNull()).select("shard", "idx", "features")
    labels = rows.filter(F.col("label").isNotNull()).select("shard", "idx", "label")
    return images.join(labels, ["shard", "idx"]).select("shard", "idx", "label", "features")
