"""The shareable copy of a store: nothing named is left in it, nothing else is changed."""

import re
from collections import Counter

from fleetpulse.plans import export
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import Store
from tests.conftest import duck_for


def test_export_hides_every_original_and_keeps_the_rest(spark, odd):
    store, work = Store(spark, odd), new_work_dir(spark, "export-test")
    rows = export.export_store(spark, store, f"{work}/one", f"{work}/house").collect()
    names = {(r.kind, r.original): r.pseudonym for r in rows}
    assert len(set(names.values())) == len(rows) and None not in names.values()

    con, want = duck_for(odd), Counter()
    norm = lambda text: (text or "").strip(" ").lower()
    for kind, table, column in [("account", "session_snapshots", "login_name"), ("account", "alert_acknowledgements", "acknowledged_by"),
                                ("host", "session_snapshots", "client_host"), ("host", "server_inventory", "host_name"),
                                ("email", "server_inventory", "owner_email"), ("email", "alert_rules", "notify_email")]:
        want.update((kind, norm(v)) for v, in con.execute(f"SELECT {column} FROM {table}").fetchall())
    messages = dict(con.execute("SELECT entry_id, message FROM error_log").fetchall())
    for m in messages.values():
        want.update(("account", norm(x)) for x in re.findall(r"account '([^']*)'", m))
        want.update(("address", norm(x)) for x in re.findall(r"\[client ([^\]]*)\]", m))
    assert {(r.kind, r.original): r.occurrences for r in rows} == {k: n for k, n in want.items() if k[1]}

    for name in export.TABLES:
        copy, table = spark.read.parquet(f"{work}/one/{name}.parquet"), getattr(store, name)
        same = [c for c in table.columns if c not in ("login_name", "acknowledged_by", "client_host", "host_name", "owner_email", "notify_email",
                                                      "message", "query_text", "sql_text")]
        assert copy.columns == table.columns
        assert sorted(map(str, copy.select(same).collect())) == sorted(map(str, table.select(same).collect()))
    for r in spark.read.parquet(f"{work}/one/error_log.parquet").collect():
        expected = re.sub(r"(?<=account ')[^']+(?=')", lambda m: names["account", norm(m[0])], messages[r.entry_id])
        assert r.message == re.sub(r"(?<=\[client )[^\]]+(?=\])", lambda m: names["address", norm(m[0])], expected)

    again = export.export_store(spark, store, f"{work}/two", f"{work}/house").collect()
    assert {(r.kind, r.original): r.pseudonym for r in again} == names
