"""Test split reads of BGZF text, byte-order mark handling, and path resolution in tasks."""

import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from karyoflow.errors import DamagedFileError
from karyoflow.plans.vcf_files import write_filtered_vcf
from karyoflow.sinks.bgzf import block_gzip
from karyoflow.sources import text
from karyoflow.sources.bgzf import read_split_lines
from karyoflow.storage.task_files import TaskFiles
from tests.support import bam
from tests.support.compare import collect_sorted
from tests.support.frames import text_lines


def read_in_splits(compressed, split_size):
    splits = (
        read_split_lines(io.BytesIO(compressed), start, start + split_size)
        for start in range(0, len(compressed), split_size)
    )
    return [bytes(line) for split in splits for batch in split for line in batch]


@settings(deadline=None)
@given(
    st.text("ab\n", max_size=60).map(str.encode), st.integers(1, 9), st.integers(7, 120)
)
def test_every_line_belongs_to_exactly_one_split(content, block_size, split_size):
    assert (
        read_in_splits(bam.compress(content, block_size), split_size)
        == content.splitlines()
    )


def test_detects_corruption_regardless_of_split_boundaries():
    compressed = bam.compress(b"one\ntwo\nsix\n", 4)
    second_block_offset = compressed.index(compressed[:4], 1)
    for corrupted in (
        compressed[:-1],
        compressed[:second_block_offset] + b"?" + compressed[second_block_offset + 1 :],
    ):
        for split_size in (
            second_block_offset - 1,
            second_block_offset,
            second_block_offset + 1,
            999,
        ):
            with pytest.raises(DamagedFileError):
                read_in_splits(corrupted, split_size)


def test_bgzf_file_is_read_in_multiple_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text, "BGZF_SPLIT_BYTES", 20_000)
    lines = [f"é {index**3}" for index in range(30_000)]
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b/part-00000").write_text("\n".join(lines))
    bgzf_paths = block_gzip(spark, [f"{tmp_path}/a b"], str(tmp_path))
    assert (
        gzip.decompress((tmp_path / "a b.bgz/part-00000.bgz").read_bytes())
        .decode()
        .split("\n")
        == lines
    )
    assert collect_sorted(text.read_lines(spark, bgzf_paths)) == [
        ("a b.bgz", *entry) for entry in enumerate(lines, 1)
    ]
    assert (
        text.read_lines_with_sort_keys(spark, bgzf_paths)
        .select("split")
        .distinct()
        .count()
        > 4
    )


def test_preserves_byte_order_mark(spark, tmp_path):
    lines = ["\ufeff##fileformat=VCFv4.2", "#CHROM"]
    (tmp_path / "a b.vcf").write_text("\n".join(lines))
    (tmp_path / "c.vcf.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    assert (
        list(
            map(
                text_lines,
                write_filtered_vcf(spark, f"{tmp_path}/*.vcf*", f"{tmp_path}/out"),
            )
        )
        == [lines] * 2
    )


def test_task_files_use_session_hadoop_config():
    # These access keys are dummy values.
    s3_config = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.b.access.key": "own",
        "fs.s3a.endpoint": "store.example",
    }
    files = TaskFiles(
        "hdfs://main:8020/user/me",
        {"fs.viewfs.mounttable.lab.link./in": "s3a://b/raw/", **s3_config},
    )
    assert files.locate("a:b.bam") == ("hdfs", "main:8020", "/user/me/a:b.bam")
    assert (
        files.locate("/a.bam")
        == files.locate("hdfs:///a.bam")
        == ("hdfs", "main:8020", "/a.bam")
    )
    assert (
        files.locate("file:///a.bam")
        == files.locate("file:/a.bam")
        == ("file", "", "/a.bam")
    )
    assert files.locate("viewfs://lab/in/x/a.bam") == ("s3a", "b", "/raw/x/a.bam")
    assert files.s3_options("b") == {
        "access_key": "own",
        "endpoint_override": "store.example",
    }
