"""Byte-range reads of SQLite databases on any Arrow filesystem.

SQLite accesses files through a virtual file system (VFS), a set of callbacks registered through
its C API. This VFS is read-only and delegates to an Arrow file, so a task fetches only the pages
it needs from an object store, without copying the recording to disk or loading it into memory.
"""

from __future__ import annotations

import _sqlite3
import ctypes
import sqlite3
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from ctypes import CFUNCTYPE, POINTER, c_char_p, c_int, c_int64, c_void_p
from functools import cache, lru_cache

import pyarrow as pa

BLOCK_BYTES = 1 << 20

_MAX_CACHED_BLOCKS = 16
_VFS_NAME = b"byte-ranges"

# SQLite result codes.
_OK = 0
_READ_ONLY = 8
_NOT_FOUND = 12
_CANNOT_OPEN = 14
_READ_FAILED = 266
_SHORT_READ = 522


class _Vfs(ctypes.Structure):
    """Version 1 of ``sqlite3_vfs``."""

    _fields_ = [
        ("version", c_int),
        ("file_bytes", c_int),
        ("path_bytes", c_int),
        ("next", c_void_p),
        ("name", c_char_p),
        ("data", c_void_p),
        ("open", c_void_p),
        ("inherited", c_void_p * 11),
    ]


class _CachedRangeReader:
    """File reader with an LRU block cache. Stores exceptions, which cannot propagate through C."""

    def __init__(self, file: pa.NativeFile):
        self.size, self.failure = file.size(), None
        self._block = lru_cache(_MAX_CACHED_BLOCKS)(
            lambda start: file.read_at(BLOCK_BYTES, start)
        )

    def read_into(self, buffer_ptr: int, count: int, offset: int) -> int:
        skip = offset % BLOCK_BYTES
        block_starts = range(offset - skip, min(offset + count, self.size), BLOCK_BYTES)
        try:
            data = b"".join([self._block(start) for start in block_starts])[
                skip : skip + count
            ]
        except Exception as error:
            self.failure = error
            return _READ_FAILED
        ctypes.memmove(buffer_ptr, data.ljust(count, b"\0"), count)
        return _OK if len(data) == count else _SHORT_READ


_readers_by_name: dict[bytes, _CachedRangeReader] = {}
_readers_by_handle: dict[int, _CachedRangeReader] = {}


@cache
def _register_vfs() -> tuple:
    """Register the VFS and return the objects SQLite points to, so the cache keeps them alive."""

    def make_stub(result_code: int):
        return CFUNCTYPE(c_int, c_void_p)(lambda handle: result_code)

    @CFUNCTYPE(c_int, c_void_p, c_char_p, c_void_p, c_int, POINTER(c_int))
    def open_file(vfs, name, handle, flags, out_flags):
        is_registered = name in _readers_by_name
        c_void_p.from_address(handle).value = (
            ctypes.addressof(methods) if is_registered else None
        )
        if not is_registered:
            return _CANNOT_OPEN
        _readers_by_handle[handle] = _readers_by_name[name]
        if out_flags:
            out_flags[0] = flags
        return _OK

    @CFUNCTYPE(c_int, c_void_p)
    def close_file(handle):
        del _readers_by_handle[handle]
        return _OK

    @CFUNCTYPE(c_int, c_void_p, c_void_p, c_int, c_int64)
    def read_file(handle, buffer_ptr, count, offset):
        return _readers_by_handle[handle].read_into(buffer_ptr, count, offset)

    @CFUNCTYPE(c_int, c_void_p, POINTER(c_int64))
    def get_file_size(handle, out_size):
        out_size[0] = _readers_by_handle[handle].size
        return _OK

    # The sqlite3_io_methods fields after the version: close, read, write, truncate, sync, size,
    # lock, unlock, check reserved lock, file control, sector size and device characteristics.
    noop = make_stub(_OK)
    reject_write = make_stub(_READ_ONLY)
    callbacks = [close_file, read_file, reject_write, reject_write, noop, get_file_size]
    callbacks += [noop, noop, noop, make_stub(_NOT_FOUND), noop, noop]
    methods = (c_void_p * 13)(
        None, *(ctypes.cast(callback, c_void_p) for callback in callbacks)
    )
    c_int.from_buffer(methods).value = 1

    library = ctypes.CDLL(getattr(_sqlite3, "__file__", None))
    library.sqlite3_vfs_find.restype = POINTER(_Vfs)
    vfs = _Vfs.from_buffer_copy(library.sqlite3_vfs_find(None).contents)
    vfs.version, vfs.name, vfs.open = 1, _VFS_NAME, ctypes.cast(open_file, c_void_p)
    library.sqlite3_vfs_register(ctypes.byref(vfs), 0)
    return vfs, methods, open_file, callbacks


@contextmanager
def connect(file: pa.NativeFile) -> Iterator[sqlite3.Connection]:
    """Open a read-only connection to the database in ``file``.

    Storage errors are re-raised unchanged, so the task is retried and a valid recording is not
    reported as corrupt.
    """
    _register_vfs()
    name = f"/{uuid.uuid4().hex}"
    reader = _CachedRangeReader(file)
    _readers_by_name[name.encode()] = reader
    uri = f"file:{name}?vfs={_VFS_NAME.decode()}&mode=ro&immutable=1"
    try:
        with closing(sqlite3.connect(uri, uri=True)) as conn:
            conn.execute("PRAGMA temp_store = MEMORY")
            yield conn
    finally:
        del _readers_by_name[name.encode()]
        if reader.failure:
            raise reader.failure
