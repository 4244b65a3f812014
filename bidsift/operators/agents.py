"""Device, operating system and browser of a request, read from its user agent by a rule table.

The rules become one native expression, which runs once per distinct agent and not per request.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsift.functions.sql import (
    json_literal,
    create_literal_df,
    aliased_columns,
    with_columns,
)
from bidsift.operators.lookup import Lookup, attach
from bidsift.sources.storage import collect_bounded

FACETS = ("device", "os", "browser")
MISSING_AGENT = " "
NO_FAMILY = "Other"
MAX_RULES = 10_000
MAX_LISTED_AGENTS = 100_000

# Each feature: the facet whose winning rule decides it, and the field of that rule.
_SOURCES = {
    "device_brand": ("device", "brand"),
    "device_family": ("device", "family"),
    "device_model": ("device", "model"),
    "os": ("os", "family"),
    "ua": ("browser", "family"),
}
AGENT_FEATURES = tuple(_SOURCES)


class AgentRule(NamedTuple):
    """One rule. Within a facet the lowest priority whose pattern is found in the agent wins.

    In `family`, `brand` and `model`, '$1' stands for the text of the pattern's first group.
    """

    facet: str
    priority: int
    pattern: str
    family: str
    brand: str | None = None
    model: str | None = None


def fill_missing_user_agent(requests: DataFrame) -> DataFrame:
    """Give requests without a user agent a blank one, so that they take the outcome of no match."""
    return requests.fillna({"useragent": MISSING_AGENT})


def _count_agents(requests: DataFrame) -> DataFrame:
    return (
        fill_missing_user_agent(requests)
        .groupBy("useragent")
        .agg(*aliased_columns(n_requests="count(*)"))
    )


class AgentRules:
    """A rule table, ready to apply."""

    def __init__(self, rules: Iterable[AgentRule]):
        self.rules = sorted(rules, key=lambda rule: (rule.facet, rule.priority))

    @classmethod
    def from_table(cls, table: DataFrame) -> AgentRules:
        """Take the rules from a table with the fields of `AgentRule`."""
        rows = collect_bounded(
            table.select(*AgentRule._fields), MAX_RULES, "user agent rules"
        )
        return cls(AgentRule(*row) for row in rows)

    def match(self, rows: DataFrame, agent: str = "useragent") -> DataFrame:
        """Add `matched`, a struct of the `AGENT_FEATURES` of an SQL expression, by running the rules on each row."""

        def feature(facet: str, field: str) -> str:
            template = f"{facet}_rule.{field}"
            group = f"regexp_extract({agent}, {facet}_rule.pattern, 1)"
            text = f"if(contains({template}, '$1'), replace({template}, '$1', {group}), {template})"
            return f"coalesce({text}, '{NO_FAMILY}')" if field == "family" else text

        features = ", ".join(
            f"{feature(*source)} AS {name}" for name, source in _SOURCES.items()
        )
        return self._with_winners(rows, agent).selectExpr(
            *rows.columns, f"struct({features}) AS matched"
        )

    def describe(self, requests: DataFrame) -> AgentFeatures:
        """Match each distinct agent of the requests once."""
        agents = Lookup.stage(self.match(_count_agents(requests)), "useragent")
        if agents.fits_broadcast:
            return AgentFeatures(agents)
        n_requests = agents.table.selectExpr("sum(n_requests)").first()[0]
        frequent = agents.table.filter(
            f"n_requests > {n_requests // MAX_LISTED_AGENTS}"
        )
        return AgentFeatures(
            Lookup.measure(frequent, "useragent"), rules_for_unlisted=self
        )

    def coverage(self, requests: DataFrame) -> DataFrame:
        """Count the requests and distinct agents that each rule wins; null priority means no rule."""
        facets = ", ".join(f"'{facet}', {facet}_rule.priority" for facet in FACETS)
        wins = self._with_winners(_count_agents(requests), "useragent").selectExpr(
            f"stack({len(FACETS)}, {facets}) AS (facet, priority)", "n_requests"
        )
        outcomes = [{"facet": facet} for facet in FACETS] + [
            rule._asdict() for rule in self.rules
        ]
        placeholders = create_literal_df(
            requests.sparkSession, outcomes, "facet: string, priority: int"
        )
        return (
            wins.unionByName(placeholders, allowMissingColumns=True)
            .groupBy("facet", "priority")
            .agg(
                *aliased_columns(
                    n_requests="coalesce(sum(n_requests), 0)",
                    n_agents="count(n_requests)",
                )
            )
        )

    def _with_winners(self, rows: DataFrame, agent: str) -> DataFrame:
        """Add `<facet>_rule`: the winning rule as a struct, or null."""
        return rows.withColumns(
            {f"{facet}_rule": self._winner(facet, F.expr(agent)) for facet in FACETS}
        )

    def _winner(self, facet: str, agent: Column) -> Column:
        # (?d) makes only LF end a line. The empty group stands in where a pattern has none of its own.
        rules = [
            rule._replace(pattern=f"(?d:{rule.pattern})()")
            for rule in self.rules
            if rule.facet == facet
        ]
        matches = [
            F.when(F.rlike(agent, F.lit(rule.pattern)), index)
            for index, rule in enumerate(rules)
        ]
        listed = json_literal(
            [rule._asdict() for rule in rules],
            "array<struct<priority: int, pattern: string, family: string, brand: string, model: string>>",
        )
        return F.get(listed, F.coalesce(*matches, F.lit(len(rules))))


@dataclass(frozen=True)
class AgentFeatures:
    """The matched agents of some requests.

    When there are too many to broadcast, only the frequent ones are listed and the rest are matched
    request by request, which is far cheaper than shuffling all requests by agent.
    """

    listed: Lookup
    rules_for_unlisted: AgentRules | None = None

    def add_to(self, requests: DataFrame) -> DataFrame:
        """Add the `AGENT_FEATURES` to the requests that were described."""
        rows = attach(fill_missing_user_agent(requests), self.listed).withColumnRenamed(
            "matched", "listed"
        )
        if self.rules_for_unlisted:
            rows = self.rules_for_unlisted.match(
                rows, "if(listed IS NULL, useragent, NULL)"
            )
            rows = with_columns(rows, listed="coalesce(listed, matched)")
        return rows.select(*requests.columns, "listed.*")
