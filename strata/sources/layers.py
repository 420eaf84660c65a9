"""Layer tables: bronze, silver and gold roots, each table at root/name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


class LayerStore:
    """Resolve ``(layer, table)`` to a storage path and read or write it.

    Tables default to Parquet; any format Spark can load (``delta`` when its
    package is installed) may be named. Paths are URIs joined as strings, so
    ``scheme://host/...`` roots keep their form.
    """

    def __init__(self, roots: Mapping[str, str], fmt: str = "parquet") -> None:
        unknown = set(roots) - set(LAYERS)
        if unknown:
            raise ValueError(f"unknown layer(s): {sorted(unknown)}")
        self.roots = {k: v.rstrip("/") for k, v in roots.items()}
        self.fmt = fmt

    @classmethod
    def under(cls, base: str, fmt: str = "parquet") -> LayerStore:
        """Layers as sibling folders of one base folder."""
        base = base.rstrip("/")
        return cls({layer: f"{base}/{layer}" for layer in LAYERS}, fmt)

    def path(self, layer: str, table: str) -> str:
        if layer not in self.roots:
            raise ValueError(f"unknown layer {layer!r}; expected one of {', '.join(LAYERS)}")
        return f"{self.roots[layer]}/{table}"

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        mode: str = "overwrite",
        partition_by: Sequence[str] | None = None,
        options: Mapping[str, str] | None = None,
    ) -> str:
        """Write a table into a layer under a Spark save mode; returns its path.

        ``overwrite`` replaces the table (with ``partitionOverwriteMode=dynamic`` in
        ``options``, only the partitions written); ``append`` adds files;
        ``ignore`` leaves an existing table alone; ``error`` fails if it exists.
        """
        target = self.path(layer, table)
        if mode not in SAVE_MODES:
            raise ValueError(f"unknown save mode {mode!r}")
        writer = df.write.format(self.fmt).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if options:
            writer = writer.options(**options)
        writer.save(target)
        return target

    def read(
        self,
        spark: SparkSession,
        layer: str,
        table: str,
        schema: T.StructType | str | None = None,
        merge_schema: bool = False,
    ) -> DataFrame:
        """Read a table by layer and name (lazily)."""
        target = self.path(layer, table)
        reader = spark.read.format(self.fmt).option("mergeSchema", merge_schema)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(target)
