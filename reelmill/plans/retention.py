"""Find expired warehouse folders. Deleting them is left to the warehouse owner."""

from reelmill.schemas import KEYS
from reelmill.sources.folders import VersionedFolder, list_folder
from reelmill.sources.warehouse import Warehouse
from reelmill.streaming import ingest
from reelmill.streaming.journal import Journal
from reelmill.streaming.runner import list_committed_step_dirs


def find_expired_folders(warehouse: Warehouse, keep: int = 2) -> list[str]:
    """Return folders not needed by a stream or by the latest ``keep`` versions of any dataset.

    Retaining more than one version lets reads that started before the latest write complete.
    """
    if keep < 1:
        raise ValueError("The current state must be kept.")
    spark = warehouse.spark
    expired = list_committed_step_dirs(warehouse) + Journal(warehouse).expired()
    # Rolling back an acceptance restores rows from the versions where the ingest stream took over.
    takeover_versions = warehouse.table("videos").takeovers(ingest.STREAM_NAME)
    for name in KEYS:
        pinned_versions = (
            takeover_versions if name in ("videos", "ingested_videos") else []
        )
        expired += warehouse.table(name).expired(keep, *pinned_versions)
    for output_type in ("results", "exports"):
        for name in sorted(list_folder(spark, warehouse.path(output_type))):
            folder = VersionedFolder(spark, warehouse.path(output_type, name))
            expired += folder.paths_besides(folder.versions()[-keep:])
    return expired
