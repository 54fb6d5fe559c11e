"""The command-line entry runs the counting job."""

import os

from lexicount.__main__ import main


def test_cli_counts_a_folder(spark, scratch, capsys):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as f:
        f.write("B a b\nc, d.\n")
    with open(f"{scratch}/p.txt", "w") as f:
        f.write("\\.\n,\n")
    assert main([f"{scratch}/in", f"{scratch}/out", "--skip", f"{scratch}/p.txt", "--case-insensitive", "--parts", "1"]) == 0
    assert '"input_words": 5' in capsys.readouterr().out
    parts = [p for p in os.listdir(f"{scratch}/out") if p.startswith("part-")]
    assert open(os.path.join(f"{scratch}/out", parts[0])).read() == "a\t1\nb\t2\nc\t1\nd\t1\n"
