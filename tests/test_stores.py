"""Test that the session's filesystem settings propagate to tasks. All credentials and hosts are fake."""

import pickle

import pytest

from plyworks.runtime.session import configured
from plyworks.runtime.stores import ArrowFileSystems


def test_s3_endpoint_and_credentials_survive_serialization(spark):
    settings = {
        "fs.s3a.endpoint": "objects.example:9000",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.access.key": "general-key",
        "fs.s3a.secret.key": "general-secret",
        "fs.s3a.bucket.raw.access.key": "raw-key",
    }
    with configured(spark, settings):
        filesystems = pickle.loads(pickle.dumps(ArrowFileSystems.of(spark)))
    assert filesystems.s3_options("raw") == {
        "endpoint_override": "objects.example:9000",
        "scheme": "http",
        "force_virtual_addressing": False,
        "access_key": "raw-key",
        "secret_key": "general-secret",
    }
    assert filesystems.s3_options("other")["access_key"] == "general-key"


def test_viewfs_mount_supports_write_list_and_read(tmp_path):
    filesystems = ArrowFileSystems(
        {"fs.viewfs.mounttable.lake.link./data": f"file://{tmp_path}"}
    )
    filesystems.write("viewfs://lake/data/a b/_c.pgn", b"1. e4")
    assert filesystems.files("viewfs://lake/data") == [
        ("viewfs://lake/data/a b/_c.pgn", 5)
    ]
    assert (
        filesystems.mapped("viewfs://lake/data/a b/_c.pgn")
        == (tmp_path / "a b/_c.pgn").read_bytes()
    )
    with pytest.raises(FileNotFoundError, match="mounted"):
        filesystems.files("viewfs://lake/elsewhere")
