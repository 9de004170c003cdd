"""Distribution of this package to the Python workers on the executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from ledgercast.runtime.files import ScratchFolder
from ledgercast.runtime.scratch import get_checkpoint_folder

_deployed_app_ids: set[str] = set()
_deploy_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package as a zip file so that current and future executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _deploy_lock:
        # A package imported from an archive was already shipped to the cluster at submit time.
        if sc.applicationId in _deployed_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        folder = ScratchFolder(get_checkpoint_folder(spark))
        zip_location = folder / f"{folder.name}.zip"
        zip_location.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_location.path)
        _deployed_app_ids.add(sc.applicationId)
