"""Fixtures that check every corpus operator plan and task is safe to run on a cluster."""

import pickletools
from unittest import mock

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer

from tests.jobs.conftest import only_distributed_writes

__all__ = ["only_distributed_writes", "only_self_contained_tasks"]


@pytest.fixture(autouse=True, scope="package")
def only_self_contained_tasks():
    """Fail if a serialized task would require an executor to import quayside."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, command) -> bytes:
        pickled = original_dumps(serializer, command)
        names = {
            arg for _, arg, _ in pickletools.genops(pickled) if isinstance(arg, str)
        }
        by_value_modules = tuple(cloudpickle.list_registry_pickle_by_value())
        names -= {module.rpartition(".")[0] for module in by_value_modules}
        assert not [
            n
            for n in names
            if n.startswith("quayside.") and not n.startswith(by_value_modules)
        ]
        return pickled

    with mock.patch.object(CloudPickleSerializer, "dumps", checked_dumps):
        yield
