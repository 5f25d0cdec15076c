"""Configuration for the batch report."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from wreckon.filesystem import join_path
from wreckon.schema import ARCHIVE_MEMBERS, TABLES

REPORTED_ANALYSES = range(1, 11)

# Maps config file keys to the six table names.
_TABLE_KEYS = {
    "Charges": "charges",
    "Damages": "damages",
    "Endorse": "endorsements",
    "PrimaryPerson": "persons",
    "Restrict": "restrictions",
    "Units": "units",
}


@dataclass(frozen=True)
class ReportConfig:
    """Input path, output paths and output format for the batch report.

    `deliveries` is the path to the input ZIP archives, or CSV files if `unpacked` is set. `outputs`
    maps analyses 1 to 10 to directories, and `members` maps the six tables to input file names.
    Rejected archives are listed in `rejects`, by default a sibling of the first output directory.
    """

    deliveries: str
    outputs: Mapping[int, str]
    members: Mapping[str, str] = field(default_factory=ARCHIVE_MEMBERS.copy)
    file_format: str = "csv"
    rejects: str | None = None
    unpacked: bool = False

    def __post_init__(self) -> None:
        if sorted(self.outputs) != list(REPORTED_ANALYSES):
            raise ValueError(
                f"Analyses 1 to 10 need a folder each; got {sorted(self.outputs)}."
            )
        if missing := [table for table in TABLES if table not in self.members]:
            raise ValueError(f"No file is named for {', '.join(missing)}.")

    @property
    def rejects_dir(self) -> str:
        parent, separator, _ = self.outputs[1].rstrip("/").rpartition("/")
        return self.rejects or f"{parent}{separator}rejected_archives"

    @classmethod
    def under(cls, input_path: str, output_dir: str, **kwargs) -> ReportConfig:
        """Build a config with default file names and numbered outputs under `output_dir`."""
        outputs = {
            n: join_path(output_dir, f"analysis_{n:02}") for n in REPORTED_ANALYSES
        }
        return cls(input_path, outputs, **kwargs)

    @classmethod
    def from_file(cls, path: str) -> ReportConfig:
        """Load a JSON config such as ``examples/report.json``, ignoring extra top-level keys."""
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        unpacked = "UnpackedInput" in settings
        if unpacked and "ZippedInput" in settings:
            raise ValueError(
                f"{path} must name either ZippedInput or UnpackedInput, not both."
            )
        try:
            member_overrides = settings.get("ExtractedInput", {})
            return cls(
                deliveries=settings["UnpackedInput" if unpacked else "ZippedInput"],
                unpacked=unpacked,
                outputs={
                    n: settings["Output"][f"Analytics {n}"] for n in REPORTED_ANALYSES
                },
                members=ARCHIVE_MEMBERS
                | {
                    _TABLE_KEYS[key]: member for key, member in member_overrides.items()
                },
                file_format=settings.get("OutputFormat", "csv"),
                rejects=settings.get("RejectedArchives"),
            )
        except KeyError as error:
            raise ValueError(
                f"The setting {error} is missing from {path} or unknown."
            ) from error
