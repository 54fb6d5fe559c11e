"""Folders rewritten as few large files hold the same lines."""

import gzip
import os
from collections import Counter

import pytest
from lexicount.sinks import compaction

MARK = "﻿"


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(gzip.compress(data.encode()) if path.endswith(".gz") else data.encode())


@pytest.fixture()
def corpus(scratch):
    """Small files of all kinds: compressed, hidden, nested, with mixed line ends and byte-order marks."""
    write(f"{scratch}/in/a b/one.txt", "a\r\nb\rc\n\n\nlast")
    write(f"{scratch}/in/a b/two.txt.gz", f"{MARK}{MARK}marked\nb\n")
    write(f"{scratch}/in/a b/_hidden.txt", "hidden\n")
    write(f"{scratch}/in/a b/sub/three.txt", "nested\n")
    write(f"{scratch}/in/marks/one.txt", f"x\n{MARK}first\n" + f"{MARK}y\n" * 40)
    write(f"{scratch}/in/empty/one.txt", "")
    for n in range(30):
        write(f"{scratch}/in/large/{n:02d}.txt", "".join(f"line {n} {i}\n" for i in range(100)))
    return f"{scratch}/in"


def by_folder(rows):
    return Counter((r.folder, r.line) for r in rows.collect())


def test_nothing_is_committed_when_lines_change(spark, corpus, scratch, monkeypatch):
    whole = compaction.write_large_files
    monkeypatch.setattr(compaction, "write_large_files", lambda lines, *rest: whole(lines.where("line != 'b'"), *rest))
    with pytest.raises(compaction.LinesDifferError, match="a b"):
        compaction.compact_folders(spark, f"{corpus}/*", f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out/folders")
    with pytest.raises(FileExistsError):
        compaction.compact_folders(spark, f"{corpus}/*", f"{scratch}/out")


def test_folders_without_lines(spark, corpus, scratch):
    assert compaction.compact_folders(spark, f"{corpus}/empty", f"{scratch}/out").count() == 0
    assert compaction.read_compacted(spark, f"{scratch}/out").count() == 0
