"""The command-line runner: parameters keep codes as text, counts as numbers,
and a job's result is written as JSON lines."""

import json
import os

from medreg.__main__ import _parse_param, job_names, main

COLUMNS = {"lab_generic_ratio": ["laboratoire", "total_medicaments", "avec_generique"],
           "load_history": ["id", "table_name", "status"], "init_tables": ["created"]}


def test_parameters_and_job_list():
    assert _parse_param("limit=50") == ("limit", 50)
    assert _parse_param("cis=600000000") == ("cis", "600000000")
    assert _parse_param("q=a=b") == ("q", "a=b")
    assert {"overview_kpis", "refresh_all", "search_products"} <= set(job_names())
    assert "open_store" not in job_names()


def test_run_writes_json_lines(spark, sf0001, scratch):
    out = os.path.join(scratch, "top")
    main(["top_labs", sf0001, "--param", "top_labos=3", "--out", out])
    rows = [json.loads(line) for name in sorted(os.listdir(out)) if name.endswith(".json")
            for line in open(os.path.join(out, name), encoding="utf-8")]
    assert len(rows) == 3 and set(rows[0]) == {"titulaire", "nb"}


def test_loads_last_between_runs(spark, scratch):
    # made-up latin-1 files: three products of one holder, one of them in a generic group
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    os.makedirs(os.path.join(landing, "2026-05-01"))
    os.makedirs(store)
    products = "".join("\t".join([str(i), f"comprimé {i}", *[""] * 8, "Société", ""]) + "\r\n" for i in (1, 2, 3))
    with open(os.path.join(landing, "2026-05-01", "CIS_bdpm.txt"), "w", encoding="latin-1", newline="") as f:
        f.write(products)
    with open(os.path.join(scratch, "groups.txt"), "w", encoding="latin-1") as f:
        f.write("7\tgroupe\t2\t0\t1\n")
    main(["refresh_from_files", store, "--param", f"landing={landing}",
          "--param", f"generiques={scratch}/groups.txt", "--out", os.path.join(scratch, "log")])

    def rows(job):
        out = os.path.join(scratch, job)
        main([job, store, "--out", out])
        return [tuple(r) for r in spark.read.json(out).select(*COLUMNS[job]).collect()]

    assert rows("lab_generic_ratio") == [("Société", 3, 1)]
    assert sorted(rows("load_history"))[0] == (1, "specialites", "OK") and os.listdir(store) == []
    assert {r[0] for r in rows("init_tables")} == {False}
