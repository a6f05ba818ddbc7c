"""Reading a real directory and packing its new files run by run."""

import os

import pytest

from riverbed.sources import directory, files, growing_archive

# Made up for the test: hidden, empty, accented and deliberately corrupted files.
FIRST = {"/a/_hidden": b"x", "/a/.dot": b"", "/a/b c/été 100%20#1.txt": b"1\r\n2", "/top": b"\xff!"}
SECOND = {"/a/b c/new": b"n", "/late/_x/y": b""}


def _write(root, contents):
    for path, content in contents.items():
        os.makedirs(os.path.dirname(root + path), exist_ok=True)
        with open(root + path, "wb") as out:
            out.write(content)


def test_every_file_is_read(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "land ing")
    _write(root, FIRST)
    os.makedirs(root + "/empty folder")
    monkeypatch.setattr(directory, "BATCH_BYTES", 2)
    got = {r.path: (bytes(r.content), r.length) for r in files.read_directory(spark, root).collect()}
    assert got == {path: (content, len(content)) for path, content in FIRST.items()}


def test_each_file_is_packed_once(spark, tmp_path, monkeypatch):
    root, archive = str(tmp_path / "in"), str(tmp_path / "archive")
    assert growing_archive.read_packed_files(spark, archive).count() == 0
    _write(root, FIRST)
    assert growing_archive.pack_new_files(spark, root, archive) == len(FIRST)
    _write(root, SECOND)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(growing_archive.versions, "write_text", fail)
        growing_archive.pack_new_files(spark, root, archive)
    assert growing_archive.read_packed_files(spark, archive).count() == len(FIRST)
    assert growing_archive.pack_new_files(spark, root, archive) == len(SECOND)
    assert growing_archive.pack_new_files(spark, root, archive) == 0
    got = {(r.file_name, r.content, r.run) for r in growing_archive.read_packed_files(spark, archive).collect()}
    assert got == {(path, content.decode("utf-8", "replace"), run) for run, part in ((1, FIRST), (2, SECOND)) for path, content in part.items()}
