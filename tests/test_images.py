"""IDX image shards cut into labelled rows with exact pixel scaling."""

import struct

import pytest

from clickpulse.sources.images import read_idx_images


def _write(folder, name, images, labels, side=2):
    with open(folder / f"images-{name}.idx", "wb") as fh:
        fh.write(struct.pack(">iiii", 2051, len(images), side, side) + bytes(b for im in images for b in im))
    with open(folder / f"labels-{name}.idx", "wb") as fh:
        fh.write(struct.pack(">ii", 2049, len(labels)) + bytes(labels))


def test_shards_cut_into_labelled_rows(spark, tmp_path):
    _write(tmp_path, "a", [[0, 255, 128, 1], [10, 20, 30, 40]], [3, 9])
    _write(tmp_path, "b", [[255, 255, 0, 0], [7, 7, 7, 7], [1, 2, 3, 4]], [0, 1])   # one image has no label
    rows = {(r["shard"], r["idx"]): r for r in read_idx_images(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [("a", 0), ("a", 1), ("b", 0), ("b", 1)]
    assert rows[("a", 0)]["label"] == 3
    assert rows[("a", 0)]["features"] == pytest.approx([0.0, 1.0, 128 / 255, 1 / 255], abs=1e-6)
    signed = {(r["shard"], r["idx"]): r for r in read_idx_images(spark, str(tmp_path), "signed").collect()}
    assert signed[("b", 0)]["features"] == pytest.approx([1.0, 1.0, -1.0, -1.0], abs=1e-6)


def test_rejects_unknown_scale(spark, tmp_path):
    with pytest.raises(ValueError):
        read_idx_images(spark, str(tmp_path), "percent")
