"""Landing zone where collectors write raw API responses as JSON Lines files."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from stopclock.sources.filesystem import Folder
from stopclock.sources.raw_files import parse_response_lines
from stopclock.sources.tables import UNLIMITED_FILE_AGE, MAX_BYTES_PER_BATCH


@dataclass(frozen=True)
class LandingFolder:
    """A streaming file source. Files must appear atomically, e.g. by rename, and names must never be reused.

    Processed files are moved to :attr:`archive` under their full original path. This keeps the
    landing folder small, since it is listed for every micro-batch.
    """

    spark: SparkSession
    path: str
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH

    @property
    def archive(self) -> str:
        """Path of the sibling directory that processed files are moved to."""
        return f"{self.path.rstrip('/')}.archive"

    def stream(self) -> DataFrame:
        """Return a stream of lines parsed by :func:`parse_response_lines`, oldest file first."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.max_bytes_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
            cleanSource="archive",
            sourceArchiveDir=self.archive,
        )
        return parse_response_lines(reader.text(self.path))

    def archive_files(self, file_urls: Iterable[str]) -> None:
        """Archive the files from a stopped stream's last micro-batch. Spark only does so when the next one starts."""
        landing = Folder(self.spark, self.path)
        archive = Folder(self.spark, self.archive)
        for url in file_urls:
            relative_path = unquote(urlsplit(url).path).lstrip("/")
            name = relative_path.rpartition("/")[2]
            if landing.has(name) and not archive.has(relative_path):
                landing.move(name, archive, relative_path)
