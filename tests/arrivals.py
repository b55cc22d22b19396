"""Folders of files that arrive one after another, as the input of streams."""

import os
import random

import pyarrow.parquet as pq


def shuffled(folder, table, path, parts, seed):
    """A table's rows in random order, as files that arrive one after another."""
    rows = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    order = random.Random(seed).sample(range(len(rows)), len(rows))
    os.makedirs(path)
    for i in range(parts):
        pq.write_table(rows.take(order[i::parts]), os.path.join(path, f"part-{i}.parquet"))
    return rows.to_pylist()


def hide(path, count):
    """Take the last files out of sight; returns a function that puts them back."""
    hidden = sorted(os.listdir(path))[-count:]
    for name in hidden:
        os.rename(os.path.join(path, name), os.path.join(path, f"_{name}"))
    return lambda: [os.rename(os.path.join(path, f"_{name}"), os.path.join(path, name)) for name in hidden]
