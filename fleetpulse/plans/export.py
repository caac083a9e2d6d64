"""A copy of the monitoring store that can be given to outside support.

Accounts, hosts, client addresses and mail addresses are replaced by pseudonyms, the same in all
tables and in every later export.  A pseudonym is made from the original with a secret that is
drawn once and stays in house, as does the list of originals.  Statements are reduced to their
fingerprints, and job messages are left out.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import re
import secrets
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.plans.querystats import fingerprint
from fleetpulse.plans.tables import current, replace_table, was_replaced
from fleetpulse.session import new_work_dir, shared_dir
from fleetpulse.sources.tables import Store

# Columns that hold an original, by kind.
COLUMNS = {"account": [("session_snapshots", "login_name"), ("alert_acknowledgements", "acknowledged_by")],
           "host": [("session_snapshots", "client_host"), ("server_inventory", "host_name")],
           "email": [("server_inventory", "owner_email"), ("alert_rules", "notify_email")]}
# Where log messages name an original, by kind.
MESSAGES = {"account": r"(account ')([^']*)(')", "address": r"(\[client )([^\]]*)(\])"}
TABLES = ["session_snapshots", "error_log", "server_inventory", "alert_rules", "alert_acknowledgements", "query_stats", "job_runs"]


def original(text: str | None) -> str:
    return (text or "").strip(" ").lower()


def pseudonym(secret: bytes, kind: str, text: str | None) -> str | None:
    """The pseudonym of an original; null and blank texts stay as they are."""
    name = original(text)
    return f"{kind}-{hmac.new(secret, f'{kind}:{name}'.encode(), hashlib.sha256).hexdigest()[:24]}" if name else text


def kept_secret(spark: SparkSession, in_house: str) -> bytes:
    """The secret of a folder that stays in house, drawn at the first export."""
    path = os.path.join(in_house, "secret")
    if not was_replaced(spark, path):
        replace_table(spark, spark.createDataFrame([(secrets.token_hex(32),)], "secret string").coalesce(1), path)
    return bytes.fromhex(current(spark, path).first()[0])


def _hidden(secret: bytes, kind: str, column: str) -> Column:
    @F.pandas_udf("string")
    def hide(values: pd.Series) -> pd.Series:
        return values.map(lambda v: pseudonym(secret, kind, v))

    return hide(F.col(column))


def _hidden_message(secret: bytes) -> Column:
    @F.pandas_udf("string")
    def hide(messages: pd.Series) -> pd.Series:
        for kind, place in MESSAGES.items():
            swap = lambda m, kind=kind: m[1] + pseudonym(secret, kind, m[2]) + m[3]
            messages = messages.map(lambda text, place=place, swap=swap: re.sub(place, swap, text) if text else text)
        return messages

    return hide(F.col("message"))


def shareable(store: Store, secret: bytes) -> dict[str, DataFrame]:
    """The export copy of each table, with all its rows and columns."""
    changed: dict[str, dict[str, Column]] = {name: {} for name in TABLES}
    for kind, places in COLUMNS.items():
        for table, column in places:
            changed[table][column] = _hidden(secret, kind, column)
    changed["error_log"]["message"] = _hidden_message(secret)
    changed["query_stats"]["query_text"] = fingerprint(F.col("query_text"))
    changed["session_snapshots"]["sql_text"] = fingerprint(F.col("sql_text"))
    changed["job_runs"]["message"] = F.lit(None).cast("string")
    return {name: getattr(store, name).withColumns(columns) for name, columns in changed.items()}


def originals(store: Store, secret: bytes) -> DataFrame:
    """One row per kind and original with its pseudonym and how often it was replaced."""
    found = [getattr(store, table).select(F.lit(kind).alias("kind"), F.col(column).alias("text"))
             for kind, places in COLUMNS.items() for table, column in places]
    found += [store.error_log.select(F.lit(kind).alias("kind"), F.explode(F.regexp_extract_all("message", F.lit(place), F.lit(2))).alias("text"))
              for kind, place in MESSAGES.items()]
    written = reduce(DataFrame.union, found).groupBy("kind", "text").count()

    @F.pandas_udf("original string, pseudonym string")
    def name(kinds: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"original": texts.map(original), "pseudonym": [pseudonym(secret, k, t) for k, t in zip(kinds, texts)]})

    named = written.select("kind", "count", name("kind", "text").alias("n")).filter("n.original != ''")
    return named.groupBy("kind", "n.original", "n.pseudonym").agg(F.sum("count").alias("occurrences"))


def export_store(spark: SparkSession, store: Store, target: str, in_house: str) -> DataFrame:
    """Write the export copies below ``target`` and the list of originals below ``in_house``; returns the list."""
    secret = kept_secret(spark, in_house)
    for name, table in shareable(store, secret).items():
        table.write.parquet(f"{target}/{name}.parquet")
    return replace_table(spark, originals(store, secret), os.path.join(in_house, "originals"))


def shareable_store_export(spark: SparkSession, folder: str) -> DataFrame:
    """Exports a store into a fresh folder and returns the list of originals."""
    in_house = os.path.join(shared_dir(spark), "fleetpulse", "in-house")
    return export_store(spark, Store(spark, folder), new_work_dir(spark, "export"), in_house)
