"""Fault injection helpers that crash a job just before or just after a commit becomes visible."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import patch

from sitesync.sources.files import SharedPath

CRASH_MESSAGE = "crash planted by the test"


@dataclass
class CrashInjector:
    """Allows ``survived`` commits to succeed, then fails the next one only."""

    after_it_is_visible: bool = False
    survived: int = 0


@contextmanager
def planted_crashes() -> Iterator[dict[str, CrashInjector]]:
    """Yield a registry of crash injectors by output directory. Each is removed once it fires."""
    injectors: dict[str, CrashInjector] = {}
    original_create_text = SharedPath.create_text

    def commit_or_crash(path: SharedPath, text: str) -> None:
        output_dir = next(
            (
                directory
                for directory in list(injectors)
                if str(path).startswith(f"{directory}/")
            ),
            None,
        )
        if output_dir is None or injectors[output_dir].survived:
            if output_dir:
                injectors[output_dir].survived -= 1
            return original_create_text(path, text)
        if injectors.pop(output_dir).after_it_is_visible:
            original_create_text(path, text)
        raise OSError(CRASH_MESSAGE)

    with patch.object(SharedPath, "create_text", commit_or_crash):
        yield injectors


def undo_last_file_commit(output_dir: str, crash: CrashInjector) -> None:
    """Simulate a crash in a file sink's last batch by deleting that batch's commit log entries."""
    log_dirs = [Path(output_dir, "stream_position", "commits")]
    if not crash.after_it_is_visible:
        log_dirs += Path(output_dir).glob("*/_spark_metadata")
    last_batch_id = max(
        int(entry.name) for entry in log_dirs[0].iterdir() if entry.name.isdigit()
    )
    for log_dir in log_dirs:
        (log_dir / str(last_batch_id)).unlink()
        (log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
