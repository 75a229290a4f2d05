"""Tests for writing, copying and reading raw text files, using synthetic data."""

import gzip
import random

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyfit.errors import OutputExistsError
from tallyfit.operators.file_lines import get_tail_lines
from tallyfit.session import session_settings
from tallyfit.sources import text_files
from tallyfit.sources.file_copy import copy_files
from tallyfit.sources.folders import Folder
from tallyfit.sources.task_files import TaskFolder
from tallyfit.sources.text_files import (
    write_text_files,
    extract_file_id,
    read_lines_with_header,
    read_numbered_lines,
)
from tests.support import assert_rows, table

LINE_SCHEMA = "file_id bigint, line_id bigint, line string"
FILES = {
    -1: ["\ufeffmarked", "", "\ufeff", ' "é" \t', "", ""],
    2: [""],
    3: ["big,header", *[f"\ufeffline {i} ★" for i in range(300)]],
}
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
}
CONCAT_FILESYSTEM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@pytest.fixture
def lines(spark):
    rows = [
        (file_id, i * 9_000, line)
        for file_id, texts in FILES.items()
        for i, line in enumerate(texts)
    ]
    return table(spark, LINE_SCHEMA, *reversed(rows))


@pytest.fixture
def reading_tasks(tmp_path_factory, monkeypatch):
    """Return a callable that counts tasks that opened a file. Each task's first attempt fails to force a retry."""
    marker_dir = tmp_path_factory.mktemp("tasks")
    original_open = TaskFolder.open

    def tracked_open(folder, path):
        if task := TaskContext.get():
            if task.attemptNumber() == 0:
                raise OSError("task lost on purpose")
            (marker_dir / f"{task.stageId()}-{task.partitionId()}").touch()
        return original_open(folder, path)

    monkeypatch.setattr(TaskFolder, "open", tracked_open)
    return lambda: len(list(marker_dir.iterdir()))


def read_part_files(folder):
    return {
        path.relative_to(folder): path.read_bytes() for path in folder.glob("*/part-*")
    }


def write_files(folder, files):
    for name, data in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)


def read_all_files(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_writes_one_file_per_id_in_line_order(spark, tmp_path):
    write_text_files(
        table(spark, LINE_SCHEMA, (7, 9, "b\r\nc"), (7, -1, "é"), (8, 0, "")),
        str(tmp_path / "landed"),
    )
    actual = sorted(
        (path.parent.name, data)
        for path, data in read_part_files(tmp_path / "landed").items()
    )
    assert actual == [("file_id=7", "é\nbc\n".encode()), ("file_id=8", b"\n")]


@pytest.mark.parametrize(
    "settings", [{}, CONCAT_FILESYSTEM_CONF], ids=["appended", "concatenated"]
)
def test_large_file_is_sorted_in_segments_and_merged(spark, lines, tmp_path, settings):
    write_text_files(lines, str(tmp_path / "whole"))
    with session_settings(spark, settings):
        assert Folder(spark, str(tmp_path)).can_concatenate() == bool(settings)
        write_text_files(lines, str(tmp_path / "joined"), segment_bytes=400)
    unsplit, merged = (
        sorted(
            (path.parent.name, data)
            for path, data in read_part_files(tmp_path / name).items()
        )
        for name in ("whole", "joined")
    )
    assert merged == unsplit and len(merged) == len(FILES)
    assert text_files._split_large_files(lines, 400).select(
        "file_id"
    ).distinct().count() > 10 + len(FILES)


@pytest.mark.parametrize("ranged", [True, False], ids=["ranged", "sequential_store"])
def test_uses_one_task_per_segment_if_range_writes_are_supported(
    spark, tmp_path, monkeypatch, reading_tasks, ranged
):
    if not ranged:
        monkeypatch.setattr(TaskFolder, "can_write_ranges", lambda _: False)
    files = {
        key: [f"é {key} {i}".ljust(400 + i, ".") for i in range(n)]
        for key, n in [(1, 12), (2, 2)]
    }
    rows = [
        (key, i << 32, line)
        for key, texts in files.items()
        for i, line in enumerate(texts)
    ]
    write_text_files(
        table(spark, LINE_SCHEMA, *rows), str(tmp_path / "landed"), segment_bytes=400
    )
    actual = {
        path.parent.name: data.decode()
        for path, data in read_part_files(tmp_path / "landed").items()
    }
    assert actual == {
        f"file_id={key}": "\n".join(texts) + "\n" for key, texts in files.items()
    }
    assert reading_tasks() == len(rows) if ranged else reading_tasks() <= len(files)
    assert [path.name for path in tmp_path.iterdir()] == ["landed"]


@pytest.mark.parametrize("splits", [{}, SMALL_SPLITS_CONF], ids=["whole", "split"])
def test_lines_and_headers_round_trip(spark, lines, tmp_path, splits):
    folder = tmp_path / "landed"
    write_text_files(lines, str(folder))

    file_id = extract_file_id(F.col("file"))
    with session_settings(spark, splits):
        numbered_df = read_numbered_lines(spark, str(folder))
        with_header_df = read_lines_with_header(
            spark, str(folder), lambda header: {"size": F.length(header)}
        )
        assert_rows(
            numbered_df.select(file_id, "line_no", "line"),
            [
                (key, line_no, line)
                for key, texts in FILES.items()
                for line_no, line in enumerate(texts, 1)
            ],
        )
        assert_rows(
            with_header_df.select(file_id, "header", "size", "line"),
            [
                (key, texts[0], len(texts[0]), line)
                for key, texts in FILES.items()
                for line in texts
            ],
        )


def test_readers_keep_all_lines_when_split_size_changes_before_execution(
    spark, lines, tmp_path
):
    folder = str(tmp_path / "landed")
    write_text_files(lines, folder)
    dfs = read_numbered_lines(spark, folder), read_lines_with_header(
        spark, folder, lambda _: {}
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert [df.count() for df in dfs] == [lines.count()] * 2


def test_reads_gzip_files_and_files_without_trailing_newline(spark, tmp_path):
    (tmp_path / "plain.txt").write_text("a\nb")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"c\n\n"))
    assert_rows(
        read_numbered_lines(spark, str(tmp_path)).drop("file"),
        [(1, "a"), (2, "b"), (1, "c"), (2, "")],
    )


def test_write_is_atomic_and_idempotent(spark, lines, tmp_path):
    folder = tmp_path / "landed"

    def write_then_fail(staging_path):
        lines.select("line").write.text(staging_path)
        spark.range(1).select(F.raise_error(F.lit("stopped"))).collect()

    with pytest.raises(PySparkException, match="stopped"):
        Folder(spark, str(folder)).publish(write_then_fail)
    assert not folder.exists()

    write_text_files(lines, str(folder))
    first_run_files = read_part_files(folder)
    write_text_files(lines, str(folder))
    assert len(first_run_files) == len(FILES)
    assert read_part_files(folder) == first_run_files


def test_copy_preserves_content_and_skips_already_copied_files(spark, lines, tmp_path):
    source, target = tmp_path / "landed %20 é", tmp_path / "copy #1"
    write_text_files(lines, str(source))
    source_files = read_part_files(source)
    copied_path, data = next(iter(source_files.items()))
    (target / copied_path).parent.mkdir(parents=True)
    (target / copied_path).write_bytes(data)

    assert copy_files(spark, str(source), str(target)) == len(FILES) - 1
    assert copy_files(spark, str(source), str(target)) == 0
    assert read_part_files(target) == read_part_files(source) == source_files


@pytest.mark.parametrize(
    "settings", [{}, CONCAT_FILESYSTEM_CONF], ids=["in_place", "concatenated"]
)
def test_large_file_is_copied_with_one_task_per_range(
    spark, tmp_path, reading_tasks, settings
):
    files = {"a %20/large é.gz": random.Random(0).randbytes(2**26 + 1)}
    write_files(tmp_path / "source", files)
    with session_settings(spark, settings):
        assert (
            copy_files(spark, str(tmp_path / "source"), str(tmp_path / "copy #1")) == 1
        )
    assert reading_tasks() == 3
    assert read_all_files(tmp_path / "copy #1") == {**files, "_SUCCESS": b""}
    assert sorted(path.name for path in tmp_path.iterdir()) == ["copy #1", "source"]


@pytest.mark.parametrize(
    "settings", [{}, CONCAT_FILESYSTEM_CONF], ids=["in_place", "concatenated"]
)
def test_failed_range_copy_leaves_no_partial_files_and_resumes(
    spark, tmp_path, monkeypatch, settings
):
    files = {
        f"{size}.bin": random.Random(size).randbytes(size)
        for size in (0, 10, 11, 12, 19, 20, 21)
    }
    source = tmp_path / "source"
    target = tmp_path / "target"
    original_open = TaskFolder.open
    write_files(source, files)
    with session_settings(spark, settings):
        with monkeypatch.context() as patch, pytest.raises(
            PySparkException, match="gone"
        ):
            patch.setattr(
                TaskFolder,
                "open",
                lambda folder, path: original_open(folder, path.replace("21", "gone")),
            )
            copy_files(spark, str(source), str(target), range_bytes=10)
        copied_files = read_all_files(target)
        assert copied_files.items() < files.items()
        assert copy_files(spark, str(source), str(target), range_bytes=10) == len(
            files
        ) - len(copied_files)
    assert read_all_files(target) == {**files, "_SUCCESS": b""}


@pytest.mark.parametrize(
    "existing",
    [b"precious", b"old", b"new" * 2**22 + b"?"],
    ids=["longer", "as_long", "end"],
)
def test_copy_raises_if_existing_target_file_differs(spark, tmp_path, existing):
    source_data = b"new" * 2**22 + b"!" if existing.endswith(b"?") else b"new"
    write_files(
        tmp_path,
        {"source/a.txt": source_data, "source/b.txt": b"b", "target/a.txt": existing},
    )
    with pytest.raises(OutputExistsError, match="a.txt exists and differs"):
        copy_files(spark, str(tmp_path / "source"), str(tmp_path / "target"))
    assert read_all_files(tmp_path / "target") == {"a.txt": existing}


def test_copies_all_files_using_session_viewfs_mount_table(spark, tmp_path):
    files = {
        "empty": b"",
        "_notes": b"n",
        "_SUCCESS": b"{}",
        "a/.hidden": b"\xff\r\n",
        "_log/b/c.gz": b"not packed",
    }
    write_files(tmp_path / "source", files)
    with session_settings(
        spark, {"fs.viewfs.mounttable.copies.link./data": tmp_path.as_uri()}
    ):
        assert (
            copy_files(
                spark, "viewfs://copies/data/source", "viewfs://copies/data/target"
            )
            == len(files) - 1
        )
    assert read_all_files(tmp_path / "target") == files


def test_discard_staged_rejects_non_staging_folder(spark, tmp_path):
    write_files(tmp_path, {"kept/a.txt": b"a"})
    with pytest.raises(ValueError, match="not a staging folder"):
        Folder(spark, str(tmp_path)).discard_staged(["kept"])
    assert read_all_files(tmp_path) == {"kept/a.txt": b"a"}


def test_tail_returns_trailing_lines_within_byte_limit(spark):
    files = {
        1: [""] * 3000,
        2: ["a", "x" * 1024],
        3: ["a", "x" * 1023],
        4: ["a", "é" * 600, "b"],
        5: ["y" * 15] * 99,
    }
    rows = [
        (key, i, line) for key, texts in files.items() for i, line in enumerate(texts)
    ]
    tail_counts = {1: 1024, 2: 0, 3: 1, 4: 1, 5: 64}
    expected = [
        (key, i, line)
        for key, i, line in rows
        if i >= len(files[key]) - tail_counts[key]
    ]
    assert_rows(get_tail_lines(table(spark, LINE_SCHEMA, *rows), 1024), expected)
