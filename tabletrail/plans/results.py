"""The value a whole job returns."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame


@dataclass
class JobResult:
    """``table`` is the job's main output (read back when the job writes it);
    ``metrics`` holds counts and scalar figures; ``reports`` side tables;
    ``outputs`` the locations written."""

    table: DataFrame
    metrics: dict[str, Any] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)
    outputs: dict[str, str] = field(default_factory=dict)
