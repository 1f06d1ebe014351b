"""File access for Python tasks, which have no Hadoop client, using the session's file system settings."""

import re
import sys
import uuid
from collections.abc import Mapping
from typing import Any, Self

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SETTING_PREFIXES = ("fs.", "dfs.")
_S3_SCHEMES = ("s3", "s3a", "s3n")
_AZURE_SCHEMES = ("abfs", "abfss")

# Maps Arrow's S3 options to the corresponding Hadoop settings under ``fs.s3a.``.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "role_arn": "assumed.role.arn",
}


def _split_uri(location: str) -> tuple[str, str, str]:
    return re.fullmatch(r"(?s)(?:([^:/]+):(?://([^/]*))?)?(.*)", location).groups("")


class ArrowFileSystems:
    """Arrow file systems for qualified Hadoop locations. Only the settings are pickled; connections are opened lazily."""

    def __init__(self, settings: Mapping[str, str]) -> None:
        self._settings = dict(settings)
        self._connected: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        """Create an instance from the cluster's Hadoop configuration, overridden by the session's settings."""
        hadoop_conf = spark._jsc.hadoopConfiguration()
        cluster_settings = hadoop_conf.getValByRegex(
            r"^(fs\.(viewfs\.mounttable|s3a|azure\.account)\.|dfs\.)"
        )
        session_settings = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(_SETTING_PREFIXES)
        }
        return cls(dict(cluster_settings) | session_settings)

    def __reduce__(self) -> tuple:
        return type(self), (self._settings,)

    def resolve(self, location: str) -> str:
        """Resolve a ViewFS location through its mount table. Other locations are returned unchanged."""
        scheme, mount_table, path = _split_uri(location)
        if scheme != "viewfs":
            return location
        prefix = f"fs.viewfs.mounttable.{mount_table or 'default'}.link"
        mount_point = path
        while mount_point and f"{prefix}.{mount_point}" not in self._settings:
            mount_point = mount_point.rpartition("/")[0]
        target = self._settings.get(
            f"{prefix}.{mount_point}" if mount_point else f"{prefix}Fallback"
        )
        if target is None:
            raise FileNotFoundError(f"no store is mounted at {location}")
        return self.resolve(target.rstrip("/") + path[len(mount_point) :])

    def s3_options(self, bucket: str) -> dict[str, Any]:
        """Return Arrow's S3 options for a bucket. As in Hadoop, per-bucket settings override global ones."""

        def get_setting(name: str) -> str:
            return self._settings.get(
                f"fs.s3a.bucket.{bucket}.{name}",
                self._settings.get(f"fs.s3a.{name}", ""),
            )

        options: dict[str, Any] = {
            option: get_setting(name)
            for option, name in _S3_SETTINGS.items()
            if get_setting(name)
        }
        if get_setting("connection.ssl.enabled") == "false":
            options["scheme"] = "http"
        if "endpoint_override" in options:
            options["force_virtual_addressing"] = (
                get_setting("path.style.access") != "true"
            )
        if (
            get_setting("aws.credentials.provider")
            .strip()
            .endswith("AnonymousAWSCredentialsProvider")
        ):
            options["anonymous"] = "access_key" not in options
        return options

    def locate(self, location: str) -> tuple[fs.FileSystem, str]:
        """Return the file system for a location and the path within it."""
        scheme, authority, path = _split_uri(self.resolve(location))
        if (scheme, authority) not in self._connected:
            self._connected[scheme, authority] = self._connect(
                scheme or "file", authority
            )
        file_system, root = self._connected[scheme, authority]
        return file_system, root.rstrip("/") + path

    def _connect(self, scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        if scheme in _S3_SCHEMES:
            return fs.S3FileSystem(**self.s3_options(authority)), authority
        if scheme in _AZURE_SCHEMES:
            container, _, host = authority.partition("@")
            account_key = self._settings.get(f"fs.azure.account.key.{host}")
            return (
                fs.AzureFileSystem(host.partition(".")[0], account_key=account_key),
                container,
            )
        if scheme == "hdfs":
            hdfs_settings = {
                key: value
                for key, value in self._settings.items()
                if key.startswith("dfs.")
            }
            return (
                fs.HadoopFileSystem(f"hdfs://{authority}", 0, extra_conf=hdfs_settings),
                "",
            )
        return fs.FileSystem.from_uri(f"{scheme}://{authority}/")

    def files(self, location: str) -> list[tuple[str, int]]:
        """List the location and size of a file, or of all files under a folder recursively, including hidden ones."""
        file_system, path = self.locate(location)
        info = file_system.get_file_info(path)
        if info.type == fs.FileType.NotFound:
            raise FileNotFoundError(f"{location} does not exist")
        entries = (
            [info]
            if info.is_file
            else file_system.get_file_info(fs.FileSelector(path, recursive=True))
        )
        return sorted(
            (location + entry.path.removeprefix(path), entry.size)
            for entry in entries
            if entry.is_file
        )

    def write(self, location: str, content: bytes | pa.Buffer) -> None:
        """Write to a temporary file and move it into place once complete, so that task retries are safe."""
        file_system, path = self.locate(location)
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}._COPYING_"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        file_system.move(temp_path, path)

    def mapped(self, location: str) -> pa.Buffer:
        """Return a file's content, memory-mapped on the local file system and read in full from any other."""
        file_system, path = self.locate(location)
        with (
            pa.memory_map(path)
            if isinstance(file_system, fs.LocalFileSystem)
            else file_system.open_input_file(path)
        ) as file:
            return file.read_buffer()
