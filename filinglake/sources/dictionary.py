"""The metric dictionary: which ``us-gaap`` tags report which standard metric."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions.columns import sql_text

# The twelve standard metrics in output order, each with its preferred tag followed by its alternates.
# ocf, icf and fcf are operating, investing and financing cash flow.
STANDARD_METRICS = {
    "revenue": (
        "Revenues",
        "SalesRevenueNet",
        "OperatingRevenue",
        "RevenueFromContractWithCustomerExcludingAssessedTax",
    ),
    "operating_income": ("OperatingIncomeLoss", "OperatingProfit"),
    "net_income": (
        "NetIncomeLoss",
        "ProfitLoss",
        "NetIncomeLossAvailableToCommonStockholdersBasic",
    ),
    "eps": (
        "EarningsPerShareBasic",
        "EarningsPerShareBasicAndDiluted",
        "EarningsPerShareDiluted",
    ),
    "assets": ("Assets",),
    "liabilities": ("Liabilities",),
    "equity": ("Equity", "StockholdersEquity"),
    "ocf": (
        "NetCashProvidedByUsedInOperatingActivities",
        "NetCashProvidedByUsedInOperatingActivitiesContinuingOperations",
    ),
    "icf": ("NetCashProvidedByUsedInInvestingActivities",),
    "fcf": ("NetCashProvidedByUsedInFinancingActivities",),
    "capex": ("CapitalExpenditures", "PaymentsToAcquirePropertyPlantAndEquipment"),
    "cash": (
        "CashAndCashEquivalentsAtCarryingValue",
        "CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalents",
    ),
}

MAX_TAGS = 5_000


class MetricTag(NamedTuple):
    """A tag-to-metric mapping. Priority 0 marks the metric's preferred tag."""

    tag: str
    metric: str
    metric_pos: int
    priority: int


@dataclass(frozen=True)
class MetricDictionary:
    """Tag-to-metric mappings, held as configuration and used to build JSON schemas and pushdown filters."""

    entries: tuple[MetricTag, ...]

    def __post_init__(self):
        if not 0 < len(self.entries) <= MAX_TAGS:
            raise ValueError(
                f"A metric dictionary must hold between 1 and {MAX_TAGS} tags for the metrics in use."
            )

    @classmethod
    def of(cls, metrics: Mapping[str, Sequence[str]] = STANDARD_METRICS) -> Self:
        """Build a dictionary from a mapping of metric names to their tags, preferred tag first."""
        return cls(
            tuple(
                MetricTag(tag, metric, metric_pos, priority)
                for metric_pos, (metric, tags) in enumerate(metrics.items())
                for priority, tag in enumerate(tags)
            )
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load a dictionary from a ``metric_tags`` table. Raise ``ValueError`` if it exceeds ``MAX_TAGS`` rows."""
        entries = (
            MetricTag(*row) for row in df.select(*MetricTag._fields).take(MAX_TAGS + 1)
        )
        return cls(
            tuple(sorted(entries, key=lambda entry: (entry.metric_pos, entry.priority)))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the dictionary to a ``metric_tags`` DataFrame."""
        rows = (
            F.struct(
                *(F.lit(value).alias(name) for name, value in entry._asdict().items())
            )
            for entry in self.entries
        )
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))

    @property
    def tags(self) -> list[str]:
        """All tags in the dictionary."""
        return [entry.tag for entry in self.entries]

    @property
    def metrics(self) -> list[str]:
        """The metric names in output order."""
        return list(dict.fromkeys(entry.metric for entry in self.entries))

    def preferred(self) -> Self:
        """Return a copy containing only each metric's preferred tag."""
        return type(self)(tuple(entry for entry in self.entries if entry.priority == 0))

    def only(self, metrics: Iterable[str]) -> Self:
        """Return a copy filtered to the given metrics."""
        selected_metrics = set(metrics)
        return type(self)(
            tuple(entry for entry in self.entries if entry.metric in selected_metrics)
        )

    def has(self, tag_col: str) -> Column:
        """Return a predicate that checks whether the tag in ``tag_col`` is in the dictionary."""
        return F.expr(f"{tag_col} IN ({', '.join(map(sql_text, self.tags))})")

    def metric_of(self, tag_col: str) -> Column:
        """Map the tag in ``tag_col`` to its metric, or to null if the tag is unknown."""
        cases = (
            f"WHEN {sql_text(entry.tag)} THEN {sql_text(entry.metric)}"
            for entry in self.entries
        )
        return F.expr(f"CASE {tag_col} {' '.join(cases)} END")

    def priority_of(self, tag_col: str) -> Column:
        """Map the tag in ``tag_col`` to its priority, or to null if the tag is unknown."""
        cases = (
            f"WHEN {sql_text(entry.tag)} THEN {entry.priority}"
            for entry in self.entries
        )
        return F.expr(f"CASE {tag_col} {' '.join(cases)} END")
