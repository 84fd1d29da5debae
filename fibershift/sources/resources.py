"""Resource definitions for the target's REST API."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Resource:
    """A REST collection with its parent path, the log section for its POST requests, and its snapshot table."""

    name: str
    parent: str
    section: str | None = None
    snapshot: str | None = None

    def path(self, project_id: int | None = None) -> str:
        """Return the path relative to the API root, or to the project for a project-scoped resource with no id given."""
        if "{project}" in self.parent and project_id is None:
            return self.name
        return f"{self.parent.format(project=project_id)}/{self.name}"


PLANT = "ospmanager"
PROJECT = "ospmanager/projects/{project}"
PROVIDER = "ispmanager"

PROJECTS = Resource("projects", PLANT, snapshot="target_projects")
ONU_TYPES = Resource("onu-types", PLANT, snapshot="target_onu_types")
CTOS = Resource("ctos", PROJECT, "CTOs", "target_ctos")
ONUS = Resource("onus", PROJECT, "ONUs", "target_onus")
FIBERS = Resource("fibers", PROJECT, "FIBERs", "target_fibers")
OLTS = Resource("olt", PROVIDER, "OLTs_ONUs", "target_olts")
VLANS = Resource("vlan", PROVIDER, "VLAN", "target_vlans")
SERVICES = Resource("internet-service", PROVIDER, "SERVICO_INTERNET", "target_services")
PACKAGES = Resource("servicepackage", PROVIDER, "SERVICO_PACOTE", "target_packages")
ACTIVATIONS = Resource("activity", PROVIDER, "CENTRAL_ATIVACAO")

RESOURCES = (
    PROJECTS,
    ONU_TYPES,
    CTOS,
    ONUS,
    FIBERS,
    OLTS,
    VLANS,
    SERVICES,
    PACKAGES,
    ACTIVATIONS,
)

# Settings of one Wi-Fi radio, using the target API's field names. Field order matches the snapshot schema.
WIFI_RADIO_API_SCHEMA = (
    "struct<wifiIndex:int,wifiRegion:string,wifiMode:string,wifiChannel:string,wifiChannelWidth:string,"
    "wifiSecurityType:string,wpaVersion:string,wpaEncryption:string>"
)
