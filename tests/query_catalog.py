"""Registry of built-in queries by name, with their SQL equivalents where available."""

from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from reelmart import queries

_MODULES = {
    info.name: import_module(f"{queries.__name__}.{info.name}")
    for info in iter_modules(queries.__path__)
}

QUERIES = {
    name: function
    for module_name, module in _MODULES.items()
    if not module_name.endswith("_sql")
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module_name, module in _MODULES.items()
    if module_name.endswith("_sql") and hasattr(module, name.upper())
}
