"""The six tables of the star schema as one value that reports take."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas as S
from tallyhouse.plans import cleaning
from tallyhouse.sources.tables import read_table


class Star:
    """Fact and dimensions, each built on first use.

    A report that needs two tables never reads or plans the other four.
    """

    def __init__(self, loaders: dict[str, Callable[[], DataFrame]], unique_keys: bool = False):
        self._loaders = loaders
        self.unique_keys = unique_keys
        self._store: Callable[[str, DataFrame], DataFrame] | None = None
        self._summaries: dict[str, DataFrame] = {}

    @classmethod
    def from_raw(cls, spark: SparkSession, source_dir: str, raw: Mapping[str, DataFrame] | None = None) -> Star:
        """Cleans the raw tables on the fly: those in ``raw``, by name, and the others from ``source_dir``."""
        given = raw or {}

        def loader(table: str) -> Callable[[], DataFrame]:
            name = S.SOURCE_OF[table]
            return lambda: cleaning.CLEANERS[table](given[name] if name in given else read_table(spark, source_dir, name))

        return cls({table: loader(table) for table in S.STAR_TABLES})

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame], unique_keys: bool = False) -> Star:
        """From warehouse tables keyed by their star-schema names.

        ``unique_keys`` says that no dimension repeats a key, as was checked before publishing.
        """
        return cls({table: (lambda df=frames[table]: df) for table in S.STAR_TABLES}, unique_keys)

    def storing_summaries(self, store: Callable[[str, DataFrame], DataFrame]) -> Star:
        """A copy whose summaries are made once; ``store`` writes one, given its name, and returns a reader of it."""
        star = Star(self._loaders, self.unique_keys)
        star._store = store
        return star

    def summary(self, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """Totals that several reports add up further: made by each report, or once if the star stores them."""
        if self._store is None:
            return rows()
        if name not in self._summaries:
            self._summaries[name] = self._store(name, rows())
        return self._summaries[name]

    def replace(self, **frames: DataFrame) -> Star:
        """A copy with some tables replaced, by attribute name (``dates=...``)."""
        names = {
            "users": S.DIM_USERS,
            "cards": S.DIM_CARDS,
            "stores": S.DIM_STORES,
            "products": S.DIM_PRODUCTS,
            "orders": S.FACT_ORDERS,
            "dates": S.DIM_DATES,
        }
        loaders = dict(self._loaders)
        for attr, df in frames.items():
            loaders[names[attr]] = lambda df=df: df
        return Star(loaders)

    @cached_property
    def users(self) -> DataFrame:
        return self._loaders[S.DIM_USERS]()

    @cached_property
    def cards(self) -> DataFrame:
        return self._loaders[S.DIM_CARDS]()

    @cached_property
    def stores(self) -> DataFrame:
        return self._loaders[S.DIM_STORES]()

    @cached_property
    def products(self) -> DataFrame:
        return self._loaders[S.DIM_PRODUCTS]()

    @cached_property
    def orders(self) -> DataFrame:
        return self._loaders[S.FACT_ORDERS]()

    @cached_property
    def dates(self) -> DataFrame:
        return self._loaders[S.DIM_DATES]()

    def table(self, name: str) -> DataFrame:
        """One table by its star-schema name, without building the others."""
        return self._loaders[name]()

    def tables(self) -> dict[str, DataFrame]:
        return {
            S.DIM_USERS: self.users,
            S.DIM_CARDS: self.cards,
            S.DIM_STORES: self.stores,
            S.DIM_PRODUCTS: self.products,
            S.FACT_ORDERS: self.orders,
            S.DIM_DATES: self.dates,
        }
