"""Connection definitions and their JDBC and storage URLs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from stockpot.errors import DefinitionError

# URL templates keyed by lowercase connection type, formatted with the connection's parameters.
JDBC_URLS = {
    "oracle": "jdbc:oracle:thin:@//{host}:{port}/{database}",
    "postgresql": "jdbc:postgresql://{host}:{port}/{database}",
    "sqlserver": "jdbc:sqlserver://{host}:{port};databaseName={database}",
    "mysql": "jdbc:mysql://{host}:{port}/{database}",
}
STORAGE_URLS = {
    "s3": "s3a://{bucket}",
    "azure_blob": "wasbs://{container}@{account}.blob.core.windows.net",
    "azure_datalake": "abfss://{container}@{account}.dfs.core.windows.net",
    "hdfs": "hdfs://{host}:{port}",
    "filesystem": "{root}",
}
DEFAULT_PORTS = {
    "oracle": 1521,
    "postgresql": 5432,
    "sqlserver": 1433,
    "mysql": 3306,
    "hdfs": 8020,
}


@dataclass(frozen=True)
class Connection:
    """A database or file store connection. Credentials are supplied separately, by the cluster or the caller."""

    kind: str
    params: Mapping[str, Any] = field(default_factory=dict)

    def jdbc_url(self) -> str:
        """Return the JDBC URL of a database connection."""
        return self._address(JDBC_URLS, "database")

    def location(self, path: str = "") -> str:
        """Return the storage URL of `path`, resolved against the connection's base `path` if it has one."""
        segments = [
            part
            for part in f"{self.params.get('path') or ''}/{path}".split("/")
            if part not in ("", ".")
        ]
        if ".." in segments:
            raise DefinitionError(f"path {path!r} leaves its connection")
        return "/".join(
            [self._address(STORAGE_URLS, "file store").rstrip("/"), *segments]
        )

    def _address(self, templates: Mapping[str, str], category: str) -> str:
        kind = self.kind.lower()
        if kind not in templates:
            raise DefinitionError(
                f"connection type {self.kind!r} is not a supported {category}"
            )
        provided_params = {
            name: value for name, value in self.params.items() if value is not None
        }
        try:
            return templates[kind].format_map(
                {"port": DEFAULT_PORTS.get(kind), **provided_params}
            )
        except KeyError as missing_key:
            raise DefinitionError(
                f"a {kind} connection needs the parameter {missing_key}"
            ) from None
