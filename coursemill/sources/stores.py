"""Opening and listing the files under a root, from inside tasks."""

import errno
import os
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from io import FileIO
from itertools import islice
from typing import BinaryIO

from pyarrow import fs

from coursemill.sources.folders import open_folder

# The longest whole path, in bytes, that each kind of store takes.
PATH_LIMITS = {"s3": 1024, "gcs": 1024, "abfs": 1024, "hdfs": 8000}

# Stores in which folders need not be made.
OBJECT_STORES = ("s3", "gcs")

# Every POSIX system takes a path of this many bytes in one call.
POSIX_PATH_BYTES = 1000

# A mount is asked for the start of this many files at once, so that their waits overlap.
PREFETCH_FILES = 64
PREFETCH_BYTES = 128 << 10


class UnsupportedPathError(Exception):
    """The store cannot hold a file at this path."""


def open_store(uri: str) -> "RemoteStore | MountedStore":
    system, base = open_folder(uri)
    if system.type_name == "local" and os.open in os.supports_dir_fd:
        return MountedStore(base)
    return RemoteStore(system, base)


class RemoteStore:
    """HDFS or an object store, through Arrow."""

    # Opening a file does not fetch its folder, so nothing is gained by reading while listing.
    files_per_visit = 0

    def __init__(self, system: fs.FileSystem, base: str):
        self._system = system
        self._base = base
        self._made = ""

    def create(self, path: str) -> BinaryIO:
        limit = PATH_LIMITS.get(self._system.type_name)
        if limit and len((self._base + path).encode()) > limit:
            raise UnsupportedPathError(f"longer than the store's {limit} bytes")
        folder = path.rpartition("/")[0]
        if folder != self._made and self._system.type_name not in OBJECT_STORES:
            self._system.create_dir(self._base + folder)
            self._made = folder
        return self._system.open_output_stream(self._base + path, compression=None)

    def write(self, path: str, content: bytes) -> None:
        with self.create(path) as stream:
            stream.write(content)

    def open(self, path: str) -> BinaryIO:
        return self._system.open_input_file(self._base + path)

    def contents(self, paths: Iterator[str]) -> Iterator[tuple[str, bytes]]:
        """Each path with its file's whole content."""
        for path in paths:
            with self.open(path) as stream:
                yield path, stream.read()

    def entries(self, folder: str) -> Iterator[tuple[str, int | None]]:
        """The path and size of each file in a folder, and its subfolders with None for a size."""
        for entry in self._system.get_file_info(fs.FileSelector(self._base + folder)):
            if entry.is_file or entry.type == fs.FileType.Directory:
                yield entry.path.removeprefix(self._base), (
                    entry.size if entry.is_file else None
                )


class MountedStore:
    """A shared POSIX mount. A long path is followed name by name, so it may have any length."""

    # Reading this many of a folder's files while it is listed spares fetching most folders again.
    files_per_visit = 16

    def __init__(self, base: str):
        self._base, self._made = base, []

    def create(self, path: str) -> BinaryIO:
        return open(self._create(path), "wb")

    def write(self, path: str, content: bytes) -> None:
        rest = memoryview(content)
        handle = self._create(path)
        try:
            while rest:
                rest = rest[os.write(handle, rest) :]
        finally:
            os.close(handle)

    def open(self, path: str) -> BinaryIO:
        return open(self._open(path), "rb")

    def contents(self, paths: Iterator[str]) -> Iterator[tuple[str, bytes]]:
        """Each path with its file's whole content."""
        while some := list(islice(paths, PREFETCH_FILES)):
            with ExitStack() as opened:
                streams = [
                    opened.enter_context(FileIO(self._open(path))) for path in some
                ]
                if hasattr(os, "posix_fadvise"):
                    for stream in streams:
                        os.posix_fadvise(
                            stream.fileno(), 0, PREFETCH_BYTES, os.POSIX_FADV_WILLNEED
                        )
                yield from zip(some, map(FileIO.readall, streams))

    def entries(self, folder: str) -> Iterator[tuple[str, int | None]]:
        """The path and size of each file in a folder, and its subfolders with None for a size."""
        prefix = folder and f"{folder}/"
        with self._handle(folder) as handle, os.scandir(handle) as found:
            for entry in found:
                if entry.is_dir():
                    yield prefix + entry.name, None
                elif entry.is_file():
                    yield prefix + entry.name, entry.stat().st_size

    def _create(self, path: str) -> int:
        try:
            return self._open(
                path, os.O_WRONLY | os.O_CREAT | os.O_TRUNC, make_folders=True
            )
        except OSError as error:
            if error.errno in (errno.ENAMETOOLONG, errno.EISDIR, errno.ENOTDIR):
                raise UnsupportedPathError(error.strerror) from error
            raise

    def _open(
        self, path: str, flags: int = os.O_RDONLY, make_folders: bool = False
    ) -> int:
        whole = (self._base + path).encode()
        if len(whole) <= POSIX_PATH_BYTES:
            if make_folders:
                self._make_folders(path.split("/")[:-1])
            return os.open(whole, flags, 0o666)
        folder, _, name = path.rpartition("/")
        with self._handle(folder, make_folders) as handle:
            return os.open(name.encode(), flags, 0o666, dir_fd=handle)

    def _make_folders(self, names: list[str]) -> None:
        """Make the folders of a path from where it leaves the previous one.

        Even asking for a folder that exists locks its parent, which other tasks then wait for.
        """
        if names == self._made:
            return
        for depth in range(len(os.path.commonprefix([names, self._made])), len(names)):
            with suppress(FileExistsError):
                os.mkdir((self._base + "/".join(names[: depth + 1])).encode())
        self._made = names

    @contextmanager
    def _handle(self, folder: str, make_folders: bool = False) -> Iterator[int]:
        handle = os.open(self._base.encode(), os.O_RDONLY)
        try:
            for name in filter(None, folder.encode().split(b"/")):
                if make_folders:
                    with suppress(FileExistsError):
                        os.mkdir(name, dir_fd=handle)
                parent, handle = handle, os.open(
                    name, os.O_RDONLY | os.O_DIRECTORY, dir_fd=handle
                )
                os.close(parent)
            yield handle
        finally:
            os.close(handle)
