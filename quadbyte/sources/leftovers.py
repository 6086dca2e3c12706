"""Find orphaned folders left by overwritten outputs and interrupted runs.

A run never deletes another run's output, because a reader may still be using an old version.
Use this listing to apply a retention policy.
"""

from collections.abc import Iterator

from quadbyte.sources import storage, versions
from quadbyte.sources.change_log import list_layer_folders
from quadbyte.sources.partitioned import get_partition_folders


def find_unreferenced_folders(folder: str) -> Iterator[str]:
    """Yield the folders under ``folder`` that no published output references.

    Call this only while no job is writing here, because in-progress versions are not yet published.
    """
    referenced = {*versions.list_published(folder), *list_layer_folders(folder)}
    referenced |= set(get_partition_folders(folder).values())
    referenced_parents = {path.rpartition("/")[0] for path in referenced}
    for name, path in _list_subfolders(folder):
        if not name.startswith(versions.VERSION_PREFIX):
            yield from find_unreferenced_folders(path)
        elif path in referenced_parents:
            yield from (
                child for _, child in _list_subfolders(path) if child not in referenced
            )
        elif referenced_parents and path not in referenced:
            yield path


def _list_subfolders(folder: str) -> list[tuple[str, str]]:
    names = (
        entry.base_name for entry in storage.list_entries(folder) if not entry.is_file
    )
    return [(name, f"{folder}/{name}") for name in names]
