"""Output locations that the jobs of a run use to write results and read each other's."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from loanrisk.sources.stored_table import StoredTable, loan_table
from loanrisk.workspace import output_folder

# JSON documents that the model and capital jobs write for dashboards.
PD_METRICS = "pd_model_metrics"
LGD_METRICS = "lgd_model_metrics"
CAPITAL_RESULTS = "capital_results"
DOCUMENTS = (PD_METRICS, LGD_METRICS, CAPITAL_RESULTS)


@dataclass(frozen=True)
class Outputs:
    """The root output folder of a run. Each job writes only to subfolders that it names."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> "Outputs":
        """Use ``out_dir`` as the root, defaulting to a new folder in the session's shared folder."""
        return cls(spark, str(output_folder(spark, out_dir)).rstrip("/"))

    def folder(self, name: str) -> str:
        """Return the path of a job's subfolder."""
        return f"{self.root}/{name}"

    def loans(self) -> StoredTable:
        """Return the stored loan table."""
        return loan_table(self.spark, self.root)

    def model(self, name: str) -> str:
        """Return the folder of a saved model, either 'pd' or 'lgd'."""
        return self.folder(f"models/{name}")

    def document(self, name: str) -> str:
        """Return the path of a JSON document listed in ``DOCUMENTS``."""
        return self.folder(f"results/{name}.json")
