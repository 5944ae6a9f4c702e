"""The library and its tests stand on their own."""

import pathlib

ROOT = pathlib.Path(__file__).resolve().parents[1]


def test_library_and_tests_do_not_import_entry_or_checks():
    for folder in ("quarry", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            if path.resolve() == pathlib.Path(__file__).resolve():
                continue
            text = path.read_text(encoding="utf-8")
            for bad in ("import _checks", "from _checks", "import __spark_entry__",
                        "from __spark_entry__"):
                assert bad not in text, f"{path} uses {bad}"


def test_every_package_imports():
    import importlib
    for path in (ROOT / "quarry").rglob("*.py"):
        mod = ".".join(path.relative_to(ROOT).with_suffix("").parts)
        importlib.import_module(mod.removesuffix(".__init__"))
