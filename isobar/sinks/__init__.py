"""Writers: CSV export, delta archive, versioned history and the run log."""
from isobar.sinks.csv_export import format_observations, write_observations_csv

__all__ = [
    "format_observations",
    "write_observations_csv",
]
