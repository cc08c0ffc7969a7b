"""Input DataFrames shared by the queries."""

from pyspark.sql import DataFrame

from slowfleet.operators.counters import clean_counters, with_workload_metrics
from slowfleet.operators.masking import filter_readable_plans
from slowfleet.operators.plan_analysis import list_table_accesses
from slowfleet.operators.settings import clean_settings, profile_servers
from slowfleet.sources.exports import Exports


class Fleet(Exports):
    """A fleet's exported tables and the cleaned DataFrames that most queries share. All are lazily evaluated."""

    @property
    def runs(self) -> DataFrame:
        """One row per collection."""
        return self.table("collection_runs")

    @property
    def events(self) -> DataFrame:
        """Raw slow query events exported as rows, including malformed and duplicate records."""
        return self.table("slow_events")

    @property
    def definitions(self) -> DataFrame:
        """The exported definitions of tables and views."""
        return self.table("table_definitions")

    @property
    def settings(self) -> DataFrame:
        """One value per collection and setting."""
        return clean_settings(self.table("server_variables"))

    @property
    def counters(self) -> DataFrame:
        """One numeric value per collection and counter."""
        return clean_counters(
            self.table("status_counters"), self.table("statement_counters")
        )

    @property
    def servers(self) -> DataFrame:
        """Each collection with its server's profile and known settings."""
        return profile_servers(self.runs, self.table("server_variables"))

    @property
    def servers_with_metrics(self) -> DataFrame:
        """The supported `servers` with their ten workload metrics."""
        return with_workload_metrics(
            self.servers,
            self.table("status_counters"),
            self.table("statement_counters"),
        )

    @property
    def plans(self) -> DataFrame:
        """The readable plan files, unmasked and possibly including duplicates."""
        return filter_readable_plans(self.table("plan_files"))

    @property
    def accesses(self) -> DataFrame:
        """The table accesses extracted from `plans`."""
        return list_table_accesses(self.plans)
