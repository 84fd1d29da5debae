"""Streaming job that builds ONU documents for reservations created during the migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fibershift.functions.columns import first_matching_label
from fibershift.loads.onus import enrich_onus, build_onu_payloads
from fibershift.operators.filters import split_by_condition
from fibershift.operators.skew import join_salted
from fibershift.plans.plant import PATH_TO_NAP, get_wired_cross_ports
from fibershift.plans.target import get_first_cto_per_code
from fibershift.run import Run
from fibershift.session import truncate_lineage
from fibershift.sinks.delivery import PAYLOAD_COLUMNS
from fibershift.sources.inventory import Inventory
from fibershift.storage import BatchTable, resolve_output_folder
from fibershift.streaming.feed import Feed

ROW_SCHEMA = (
    "id_reservation_onu bigint, status string, cto_id bigint, type_id bigint, name string, address string, "
    "latitude double, longitude double"
)
COLUMNS = tuple(column.split()[0] for column in ROW_SCHEMA.split(","))


def stream_onu_documents(
    spark: SparkSession, data_dir: str, run: Run = Run(), stream_config: Feed = Feed()
) -> DataFrame:
    """Append valid reservations and their payloads to ``onu_documents/ready``; quarantine the rest in ``onu_documents/held``.

    The plant tables are static, so the cross-port-to-CTO lookup is computed once rather than per micro-batch.
    Users and cross ports are semi-joined to each batch's keys at read time, so small batches shuffle little data.
    """
    inventory = Inventory(spark, data_dir)
    output_dir = resolve_output_folder(spark, run.out_dir) / "onu_documents"
    ready_table = BatchTable(output_dir / "ready", ROW_SCHEMA)
    quarantine_table = BatchTable(output_dir / "held", ROW_SCHEMA)
    cross_ports_df = join_salted(
        get_wired_cross_ports(inventory, PATH_TO_NAP),
        get_first_cto_per_code(inventory),
        "nap_code",
    )
    cto_lookup_df = truncate_lineage(
        cross_ports_df.select("id_cross_port", "has_nap", "cto_id")
    )

    def append_batch(reservations_df: DataFrame, batch_id: int) -> None:
        null_checks = {
            "NO_NAP": "has_nap",
            "CTO_NOT_LOADED": "cto_id",
            "UNKNOWN_MODEL": "type_id",
        }
        status = first_matching_label(
            {reason: col(column).isNull() for reason, column in null_checks.items()},
            "READY",
        )
        batch_users_df, batch_ctos_df = (
            df.join(reservations_df.select(join_key).distinct(), join_key, "left_semi")
            for df, join_key in (
                (inventory["usuarios"], "id_usuarios"),
                (cto_lookup_df, "id_cross_port"),
            )
        )
        with_cto_df = join_salted(reservations_df, batch_ctos_df, "id_cross_port")
        enriched_df = enrich_onus(
            inventory.replacing(usuarios=batch_users_df), with_cto_df
        ).withColumn("status", status)
        classified_df = truncate_lineage(
            enriched_df.select(*COLUMNS, "mac", "mac_address")
        )
        ready_df, quarantined_df = split_by_condition(
            classified_df, col("status") == "READY"
        )
        ready_table.part(batch_id).store(
            build_onu_payloads(ready_df, run.time).select(*COLUMNS, *PAYLOAD_COLUMNS)
        )
        quarantine_table.part(batch_id).store(quarantined_df.select(*COLUMNS))

    stream_config.run(
        stream_config.read(inventory, "reservation_onu").writeStream.foreachBatch(
            append_batch
        ),
        output_dir / "progress",
    )
    return ready_table.read().unionByName(quarantine_table.read())
