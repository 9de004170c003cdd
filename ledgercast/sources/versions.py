"""Versioned outputs that are published atomically once they are complete."""

from __future__ import annotations

import json
import logging
from typing import Any

from ledgercast.runtime.files import Location

logger = logging.getLogger(__name__)


class MissingOutputError(LookupError):
    """An output was requested before any version of it was published."""


class StaleOutputError(RuntimeError):
    """A stored output was created from a different source or with different settings than the current job's."""


class VersionedOutput:
    """An output whose files are written to new folders and become visible once a version record references them.

    A job that fails midway leaves only unreferenced files, so readers keep seeing the previous
    version. Earlier versions stay readable until the platform's retention policy removes them. Only one
    job may write an output at a time; a writer fails if its version number is already committed.
    """

    def __init__(self, location: Location) -> None:
        self.location = location
        self.spark = location.spark
        self._records = location / "_versions"
        self._seen = 0

    @property
    def version(self) -> int:
        """The current version number, or 0 if nothing has been published. Safe to read from multiple threads."""
        version = self._seen
        if not version:
            record_files = (
                name for name in self._records.children() if name.endswith(".json")
            )
            version = max(
                (int(name.removesuffix(".json")) for name in record_files), default=0
            )
        while self._record_file(version + 1).exists():
            version += 1
        self._seen = version
        return version

    def exists(self) -> bool:
        return self.version > 0

    def record(self, version: int | None = None) -> dict[str, Any]:
        """Return the metadata record of a version, by default the current one."""
        version = self.version if version is None else version
        if not version:
            raise MissingOutputError(f"Nothing is stored at {self.location}")
        return json.loads(self._record_file(version).read_text())

    def publish(self, record: dict[str, Any], version: int | None = None) -> None:
        """Commit ``record`` as the current version. Pass the expected new ``version`` if it builds on the previous one."""
        version = version or self.version + 1
        temp_file = self._records.new_child("draft")
        temp_file.write_text(json.dumps(record, indent=1))
        temp_file.publish_as(self._record_file(version))
        logger.info("Published version %d of %s", version, self.location)

    def _record_file(self, version: int) -> Location:
        return self._records / f"{version:08d}.json"


def pin_config(location: Location, **config: Any) -> None:
    """Record the config an incrementally updated output was created with, and raise if a later run changes it."""
    config_store, config = VersionedOutput(location / "made_with"), json.loads(
        json.dumps(config)
    )
    stored_config = config_store.record() if config_store.exists() else {}
    if old_values := {
        name: stored_config[name]
        for name in config
        if stored_config.get(name, config[name]) != config[name]
    }:
        new_values = {name: config[name] for name in old_values}
        raise StaleOutputError(
            f"{location} was made with {old_values}, not {new_values}; give the job a new output folder"
        )
    if config.keys() - stored_config.keys():
        config_store.publish(stored_config | config)
