"""Stub senders that simulate the target, for dry-running a load and inspecting its documents."""

from __future__ import annotations

import hashlib
import json
import re

from fibershift.operators.ports import OUTPUT_PORT_PREFIX
from fibershift.sinks.transport import Reply, Request, RestTransport, Sender
from fibershift.sources.resources import OLTS

CANONICAL_MAC = re.compile(r"[0-9A-F]{2}(?::[0-9A-F]{2}){5}")


def _generate_record_id(request: Request) -> int:
    """Return a positive 62-bit record id that is deterministic across attempts."""
    return (
        int.from_bytes(
            hashlib.blake2b(
                f"{request.path} {request.key}".encode(), digest_size=8
            ).digest(),
            "big",
        )
        >> 2
    )


def accept_all(request: Request) -> Reply:
    """Accept every document and reply with only an id. OLTs are first challenged with a fake host key fingerprint."""
    if (
        request.path == OLTS.path()
        and json.loads(request.body)["sshParameters"]["fingerprint"] is None
    ):
        return Reply(428, '{"fingerprint":"REHEARSAL"}')
    return Reply(201, f'{{"id":{_generate_record_id(request)}}}')


def accept_canonical_macs(request: Request) -> Reply:
    """Simulate all three outcomes: accept a canonical MAC, reject any other, and raise if the MAC is null."""
    mac = json.loads(request.body)["macAddress"]
    if mac is None:
        raise ConnectionError("no reply to a document without macAddress")
    return (
        accept_all(request)
        if CANONICAL_MAC.fullmatch(mac)
        else Reply(422, '{"message":"Malformed macAddress"}')
    )


def accept_named(request: Request) -> Reply:
    """Accept documents that have a natural key on the first attempt and reject the rest."""
    return (
        Reply(201, f'{{"id":{_generate_record_id(request)}}}')
        if request.ref
        else Reply(422, '{"message":"Missing key"}')
    )


def accept_and_echo(request: Request) -> Reply:
    """Accept every document and echo the full record, adding the ids and port names that downstream loads need."""
    record = {**json.loads(request.body), "id": _generate_record_id(request)}
    port_id = record["id"]
    if "macAddress" in record:
        record["ports"] = [{"id": port_id, "name": "pon 0"}]
    for splitter in record.get("splitters", ()):
        port_names = [
            f"{OUTPUT_PORT_PREFIX}{index - 1}" if index else "input port 0"
            for index in range(len(splitter["ports"]))
        ]
        splitter["ports"] = [
            {"id": port_id + n, "name": f"{splitter['name']} {name}"}
            for n, name in enumerate(port_names)
        ]
        port_id += len(port_names)
    return Reply(201, json.dumps(record))


def build_dry_run_transport(sender: Sender = accept_all) -> RestTransport:
    """Build a transport for a stub sender. Its calls are safe to repeat, so it commits infrequently."""
    return RestTransport(sender, calls_per_commit=250_000, target="rehearsal")
