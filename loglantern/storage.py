"""Directory and metadata file operations on any file system that Spark supports."""

import json
import uuid

from pyspark.sql import SparkSession


def generate_unique_name(prefix: str) -> str:
    """Return a file or directory name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def _get_file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_file_system(spark, path)
    return fs.isFile(hadoop_path)


class Folder:
    """Lists a directory and manages its small metadata files. Never reads or writes table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._files, self._root = _get_file_system(spark, self.path)
        self._own: set[str] = set()

    def _entry(self, name: str):
        return self._root.suffix(f"/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._entry(name))

    def read_note(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_note(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically."""
        temp_name = generate_unique_name("_draft")
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.publish(temp_name, name)
        self._own.add(name)

    def pin(self, name: str, **settings: object) -> None:
        """Persist the settings on first use, and raise ``ValueError`` if they later differ."""
        requested = ", ".join(f"{key}={value}" for key, value in settings.items())
        settings_file = f"{name}.settings"
        if not self.has(settings_file):
            self.write_note(settings_file, requested)
        elif (saved := self.read_note(settings_file)) != requested:
            raise ValueError(
                f"{name} was started with {saved} and cannot resume with {requested}"
            )

    def publish(self, temp_name: str, name: str) -> None:
        """Commit a temporary file or directory atomically by renaming it to its final name."""
        if self.has(name) or not self._files.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def reserve(self, prefix: str) -> str:
        """Reserve a unique name for an entry this run will create and may later ``discard``."""
        name = generate_unique_name(prefix)
        self._own.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry, or a path under it, only if it was created through this instance."""
        if name.partition("/")[0] in self._own:
            self._files.delete(self._entry(name), True)
            self._own.discard(name)


class Journal:
    """Versioned state, updated atomically by writing a new numbered JSON file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._number: int | None = None
        self._state: dict | None = None

    def latest(self) -> dict | None:
        """Return the latest state, or None if the journal is empty."""
        version = max(
            (int(name.removesuffix(".json")) for name in self._names()), default=0
        )
        if version != self._number:
            self._state = (
                json.loads(self._folder.read_note(_entry_file_name(version)))
                if version
                else None
            )
            self._number = version
        return self._state

    def add(self, state: dict) -> None:
        """Commit the version after the last one seen. Fails if another job committed it first."""
        if self._number is None:
            self.latest()
        self._folder.write_note(_entry_file_name(self._number + 1), json.dumps(state))
        self._number, self._state = self._number + 1, state
        # Retain the previous version, since a concurrent reader may still be using it.
        self._folder.discard(_entry_file_name(self._number - 2))

    def outdated_paths(self) -> list[str]:
        """Return the file paths of all versions before the latest."""
        return [f"{self._folder.path}/{name}" for name in self._names()[:-1]]

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]


def _entry_file_name(version: int) -> str:
    return f"{version:012d}.json"
