"""Catalog views over stored tables, so SQL and BI tools can query them without this library."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from touchline.functions.expressions import quoted, text_literal


@dataclass(frozen=True)
class CatalogView:
    """A permanent view, such as ``gold.dim_teams``, with a comment and optional column comments."""

    name: str
    description: str
    column_descriptions: Mapping[str, str]

    def point_at(
        self, spark: SparkSession, root: str, paths: Sequence[str], schema: StructType
    ) -> None:
        """Create or replace the view over the given Parquet files and folders under ``root``."""
        namespace = self.name.rpartition(".")[0]
        if not spark.catalog.databaseExists(namespace):
            location = text_literal(f"{root}/_namespaces/{namespace}")
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}")
        path_glob = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root) + "/{" + ",".join(paths) + "}"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} ({', '.join(map(self._declared, schema.names))}) "
            f"COMMENT {text_literal(self.description)} "
            f"AS SELECT {', '.join(map(quoted, schema.names))} FROM parquet.{quoted(path_glob)}"
        )

    def _declared(self, column: str) -> str:
        description = self.column_descriptions.get(column)
        return quoted(column) + (
            f" COMMENT {text_literal(description)}" if description else ""
        )
