"""Loading and checking the retail tables.

``RetailTables`` holds the yearly sales shards and the five dimensions as lazy
DataFrames. Reports take it as their only input, so the same code runs over
Parquet folders, catalog tables or DataFrames built in a test.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from spokewise.session import bound_partitions
from spokewise.sources import schemas

DEFAULT_SHARDS = ("order_lines_2015", "order_lines_2016", "order_lines_2017")

# Largest dimension, in rows, that a join may broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 500_000

# Consolidated forms of the shards that may be written once and read back:
# every distinct row, the five-column lines, and the lines with their territory.
GRAINS = ("all_rows", "sales_lines", "territory_sales_lines")

# Dimensions that are small by nature and may be broadcast after a size check.
SMALL_DIMENSIONS = ("products", "subcategories", "categories", "territories")


class LayoutError(ValueError):
    """A table lacks a declared column or holds it in an incompatible type."""


_INTEGRAL_WIDTH = {ByteType(): 1, ShortType(): 2, IntegerType(): 3, LongType(): 4}
_INTEGRAL_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def _widens_to(source: DataType, target: DataType) -> bool:
    """True when every value of ``source`` is exactly representable in ``target``."""
    if source == target:
        return True
    if source in _INTEGRAL_WIDTH and target in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[source] <= _INTEGRAL_WIDTH[target]
    if isinstance(target, DecimalType):
        if isinstance(source, DecimalType):
            return source.scale <= target.scale and (
                source.precision - source.scale <= target.precision - target.scale
            )
        if source in _INTEGRAL_DIGITS:
            return _INTEGRAL_DIGITS[source] <= target.precision - target.scale
    return False


def conform(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Check ``df`` against a declared layout and cast compatible columns up.

    Columns are matched by name, so their order does not matter; declared
    columns come first in declared order and extra columns follow unchanged.
    """
    present = {field.name: field.dataType for field in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise LayoutError(f"{table}: missing column(s) {', '.join(missing)}")
    wrong = [
        f"{f.name} is {present[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in declared.fields
        if not _widens_to(present[f.name], f.dataType)
    ]
    if wrong:
        raise LayoutError(f"{table}: incompatible column type(s): {'; '.join(wrong)}")
    declared_names = {f.name for f in declared.fields}
    columns = [
        F.col(f.name) if present[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in declared.fields
    ]
    columns += [F.col(name) for name in df.columns if name not in declared_names]
    return df.select(*columns)


TableSource = DataFrame | Callable[[], DataFrame]

_DIMENSIONS = {
    "products": schemas.PRODUCTS,
    "customers": schemas.CUSTOMERS,
    "subcategories": schemas.SUBCATEGORIES,
    "categories": schemas.CATEGORIES,
    "territories": schemas.TERRITORIES,
}


class RetailTables:
    """The sales shards and the product, customer and territory dimensions.

    Each table is given as a DataFrame or as a function that reads one, and is
    checked against its declared layout on first use; a report therefore
    reads only the tables it needs.

    Dimensions that are small by nature (products and their hierarchy,
    territories) are broadcast to the joins that use them, but only after a
    row count proves they are below ``broadcast_rows``; beyond it the joins
    fall back to a shuffle. Customers grow with the data and are never
    broadcast.
    """

    def __init__(
        self,
        shards: Sequence[TableSource],
        products: TableSource,
        customers: TableSource,
        subcategories: TableSource,
        categories: TableSource,
        territories: TableSource,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        shard_names: Sequence[str] | None = None,
        spark: SparkSession | None = None,
        grains: Mapping[str, TableSource] | None = None,
    ) -> None:
        if not shards:
            raise ValueError("at least one sales shard is needed")
        self._shard_sources = tuple(shards)
        self.shard_names = tuple(shard_names) if shard_names else tuple(f"shard_{i}" for i in range(len(shards)))
        self._sources: dict[str, TableSource] = {
            "products": products,
            "customers": customers,
            "subcategories": subcategories,
            "categories": categories,
            "territories": territories,
        }
        self._tables: dict[str, DataFrame] = {}
        self._shards: tuple[DataFrame, ...] | None = None
        self._spark = spark
        self._grain_sources: dict[str, TableSource] = dict(grains or {})
        self._grains: dict[str, DataFrame] = {}
        self.broadcast_rows = broadcast_rows
        self._fits: dict[str, bool] = {}

    @staticmethod
    def _resolve(source: TableSource) -> DataFrame:
        return source if isinstance(source, DataFrame) else source()

    def _dimension(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = conform(self._resolve(self._sources[name]), _DIMENSIONS[name], name)
        return self._tables[name]

    @property
    def shards(self) -> tuple[DataFrame, ...]:
        if self._shards is None:
            self._shards = tuple(
                conform(self._resolve(s), schemas.SHARD, name) for s, name in zip(self._shard_sources, self.shard_names)
            )
        return self._shards

    @property
    def products(self) -> DataFrame:
        return self._dimension("products")

    @property
    def customers(self) -> DataFrame:
        return self._dimension("customers")

    @property
    def subcategories(self) -> DataFrame:
        return self._dimension("subcategories")

    @property
    def categories(self) -> DataFrame:
        return self._dimension("categories")

    @property
    def territories(self) -> DataFrame:
        return self._dimension("territories")

    def grain(self, name: str) -> DataFrame | None:
        """A consolidated grain given at construction (see :data:`GRAINS`), or None."""
        if name not in self._grain_sources:
            return None
        if name not in self._grains:
            self._grains[name] = self._resolve(self._grain_sources[name])
        return self._grains[name]

    def with_grains(self, grains: Mapping[str, TableSource]) -> "RetailTables":
        """The same tables, with reports reading the given consolidated grains instead of the shards."""
        unknown = set(grains) - set(GRAINS)
        if unknown:
            raise ValueError(f"unknown grain(s): {', '.join(sorted(unknown))}")
        copy = self.with_shards(self.shards, self.shard_names)
        copy._grain_sources = {**self._grain_sources, **grains}
        return copy

    @property
    def spark(self) -> SparkSession:
        if self._spark is None:
            given = [s for s in (*self._shard_sources, *self._sources.values()) if isinstance(s, DataFrame)]
            self._spark = given[0].sparkSession if given else self.shards[0].sparkSession
        return self._spark

    def fits_broadcast(self, name: str) -> bool:
        """Whether dimension ``name`` has at most ``broadcast_rows`` rows.

        Each count stops after ``broadcast_rows + 1`` rows, so checking a large
        table costs little. One job counts ``name`` together with every other
        broadcast candidate (:data:`SMALL_DIMENSIONS`) already read and not yet
        checked; answers are kept for this instance.
        """
        if name not in self._fits:
            names = [n for n in SMALL_DIMENSIONS if n in self._tables and n not in self._fits and n != name]
            names.append(name)
            cap = self.broadcast_rows + 1
            probes = [getattr(self, n).select(F.lit(n).alias("table")).limit(cap) for n in names]
            counts = dict(reduce(DataFrame.union, probes).groupBy("table").count().collect())
            self._fits.update({n: counts.get(n, 0) <= self.broadcast_rows for n in names})
        return self._fits[name]

    def small(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, derived from dimension ``name`` without adding rows, hinted for broadcast if it fits."""
        return F.broadcast(df) if self.fits_broadcast(name) else df

    def with_shards(self, shards: Sequence[DataFrame], names: Sequence[str] | None = None) -> "RetailTables":
        return RetailTables(
            shards,
            *[self._tables.get(name, source) for name, source in self._sources.items()],
            broadcast_rows=self.broadcast_rows,
            shard_names=names,
            spark=self._spark,
        )


def load_tables(
    spark: SparkSession,
    root: str,
    shards: Iterable[str] = DEFAULT_SHARDS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> RetailTables:
    """Read ``<root>/<table>.parquet`` for every shard and dimension."""
    bound_partitions(spark)
    root = root.rstrip("/")
    shard_names = list(shards)

    def reader(name: str) -> Callable[[], DataFrame]:
        return lambda: spark.read.parquet(f"{root}/{name}.parquet")

    return RetailTables(
        [reader(name) for name in shard_names],
        *[reader(name) for name in _DIMENSIONS],
        broadcast_rows=broadcast_rows,
        shard_names=shard_names,
        spark=spark,
    )
