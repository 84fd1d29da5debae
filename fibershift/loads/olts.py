"""Load the provider's optical line terminals (OLTs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fibershift.functions.columns import fill_defaults
from fibershift.functions.documents import document
from fibershift.functions.jsontext import json_text, with_parsed_json
from fibershift.loads.loader import LoadSpec, build_outbox, run_load
from fibershift.plans.calls import deduplicate_calls, posts
from fibershift.run import Run
from fibershift.sinks.delivery import (
    FINGERPRINT_PATH,
    ReplyTable,
    build_payloads,
    build_challenge_responses,
    post_all,
)
from fibershift.sinks.rehearsal import build_dry_run_transport
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import OLTS
from fibershift.storage import resolve_output_folder

DEFAULT_COMMUNITY = "private"
COLUMNS = (
    "id_olt",
    "description",
    "ip_address",
    "location",
    "snmp_community",
    "ssh_user",
    "ssh_password",
    "privileged_password",
)
CHALLENGE_RESPONSE_FIELDS = {
    "ip_address": "$.ipAddress",
    "snmp_community": "$.snmpV2Parameters.community",
    "fingerprint": FINGERPRINT_PATH,
    "ssh_user": "$.sshParameters.user",
    "ssh_password": "$.sshParameters.password",
    "privileged_password": "$.sshParameters.privilegedModePassword",
}


def olt_outbox(inventory: Inventory, run: Run) -> DataFrame:
    """Build one document per OLT, with a null fingerprint. Coordinates and the SNMP read community are only logged."""
    olts = fill_defaults(
        inventory["olt"], {"comunidad_write": DEFAULT_COMMUNITY}
    ).withColumnsRenamed(
        {
            "id": "id_olt",
            "name": "description",
            "ip": "ip_address",
            "comunidad_write": "snmp_community",
            "username": "ssh_user",
            "password": "ssh_password",
            "enable_password": "privileged_password",
        }
    )
    template = {
        "description": col("description"),
        "ipAddress": col("ip_address"),
        "location": col("location"),
        "snmpV3Parameters": None,
        "snmpV2Parameters": {"community": col("snmp_community")},
        "sshParameters": {
            "fingerprint": None,
            "password": col("ssh_password"),
            "privilegedModePassword": col("privileged_password"),
            "user": col("ssh_user"),
        },
    }
    context = {
        "latitude": col("latitude"),
        "longitude": col("longitude"),
        "readCommunity": col("comunidad_read"),
    }
    payloads = build_payloads(
        olts.withColumn("location", lit("")), template, "id_olt", "ip_address", context
    )
    return build_outbox(payloads, COLUMNS)


OLT_LOAD = LoadSpec(OLTS, olt_outbox, answers_challenges=True)


def migrate_olts(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Load every OLT with its management credentials, confirming its SSH host key if the target requests it."""
    return run_load(spark, data_dir, run, OLT_LOAD).select(*COLUMNS)


def answer_fingerprint_challenges(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Post a challenge response for each logged OLT post whose reply contained a host fingerprint.

    Each response is posted once, even across restarts, and is never retried. Returns the responses' parsed fields.
    """
    output_folder = resolve_output_folder(spark, run.out_dir)
    calls = deduplicate_calls(
        posts(Inventory(spark, data_dir)["api_log"], OLTS), "ref", "request", "body"
    )
    challenge_responses = build_challenge_responses(calls).select(
        "call_id",
        col("call_id").cast("string").alias("doc_key"),
        "ref",
        "request",
        document(None).alias("context"),
    )
    outbox = (output_folder / "outbox" / "challenges" / run.label).store(
        challenge_responses
    )
    replies = ReplyTable(output_folder, "challenges", run.label)
    unsent = outbox.join(replies.read(), "doc_key", "left_anti")
    post_all(unsent, OLTS.path(), run.transport or build_dry_run_transport(), replies)
    fields = (
        json_text("sent", path).alias(name)
        for name, path in CHALLENGE_RESPONSE_FIELDS.items()
    )
    return with_parsed_json(outbox, "request", "sent").select("call_id", *fields)
