"""Tests that broadcast objects deserialize on workers that cannot import the package."""

import subprocess
import sys
from types import SimpleNamespace

from pyspark import cloudpickle

from tallyrun.llm.decontamination import NgramIndex
from tallyrun.llm.sharing import broadcast_factory


def test_broadcast_object_is_built_once_without_importing_package():
    fake_sc = SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))
    index = NgramIndex(["7"], [b"blue heron"], window_words=10)
    get_index = broadcast_factory(SimpleNamespace(sparkContext=fake_sc), lambda: index)
    script = (
        "import pickle, sys; sys.modules['tallyrun'] = None; get = pickle.load(sys.stdin.buffer); "
        "assert get() is get() and get().scan(b'a blue heron')[-1] == ['7']"
    )
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(get_index), check=True
    )
