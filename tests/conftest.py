from tests.support.fixtures import (
    cluster_limits,
    odd_dir,
    sample_dir,
    spark,
    warehouse,
    written_plans,
)

__all__ = [
    "cluster_limits",
    "odd_dir",
    "sample_dir",
    "spark",
    "warehouse",
    "written_plans",
]
