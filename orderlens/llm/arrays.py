"""Arrays that tasks write to the shared folder and other tasks memory-map."""

from __future__ import annotations

import re
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write under a temporary name first, so a task that is lost or runs twice leaves a whole file."""
    system, root = _place(folder)
    system.create_dir(root, recursive=True)
    part = f"{root}/_{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data)
    system.move(part, f"{root}/{name}")


def map_array(folder: str, name: str, dtype) -> np.ndarray:
    """Memory-map a saved array; from a remote store it is first copied to an unnamed local file."""
    system, root = _place(folder)
    path = f"{root}/{name}"
    if not system.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    local = tempfile.TemporaryFile()
    with system.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            local.write(block)
    local.flush()
    return np.memmap(local, dtype, "r")
