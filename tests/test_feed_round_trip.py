"""The raw report feed written back out as its delivery files, then read by the file jobs.

The files are rebuilt from the report_lines table (one file per source_file, lines in line_no
order), so the file reader must give back exactly the table's lines and positions, and the
command-line report over the files must equal the same report over the table.
"""

from __future__ import annotations

import glob
import os
from collections import defaultdict

from epiflow.__main__ import build_parser, run
from epiflow.plans import catalog
from epiflow.sources import tables
from epiflow.sources.lines import read_report_files


def test_feed_files_round_trip(spark, scratch, data_root):
    tables_dir = f"{data_root}/odd"
    files = defaultdict(dict)
    for r in tables.report_lines(spark, tables_dir).collect():
        files[r.source_file][r.line_no] = r.line
    root = f"{scratch}/feed"
    for source, lines in files.items():
        path = f"{root}/{source}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines[i] for i in range(1, max(lines) + 1)) + "\n")

    back = {
        (r.source_file.split("/feed/", 1)[1], r.line_no): r.line
        for r in read_report_files(spark, root).collect()
    }
    assert back == {(s, n): line for s, lines in files.items() for n, line in lines.items()}

    out = f"{scratch}/report"
    args = ["total-cases", "--input", root, "--out", out, "--all-locations"]
    assert run(build_parser().parse_args(args), spark) == 0
    written = []
    for f in sorted(glob.glob(f"{out}/part-*")):
        written += open(f, encoding="utf-8").read().splitlines()
    from_table = {r.location: r.total_cases for r in catalog.total_cases_report_all_locations(spark, tables_dir).collect()}
    assert written == [f"{k}\t{from_table[k]}" for k in sorted(from_table, key=lambda k: k.encode("utf-8"))]
