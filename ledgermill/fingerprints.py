"""Deterministic content hashing of Python values, stable across processes.

Hashing pickled bytes is not enough. Pickle stores an importable function by name, without its code or the settings it
reads, and its output varies with set ordering, file paths and string interning. The pickle protocol is therefore used
only to decompose objects, and their components are hashed in a fixed order.
"""

import dis
import hashlib
import pickle
import sys
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import cache
from importlib.util import find_spec
from itertools import islice, takewhile
from pathlib import Path
from types import CellType, CodeType, FunctionType, MethodType, ModuleType, NoneType

from pyspark import cloudpickle

_PRIMITIVE_TYPES = (NoneType, bool, int, float, complex, str, bytes, bytearray)
_PACKAGE_DIRS = {"site-packages", "dist-packages"}
# Code object attributes that affect behaviour. File names and line numbers do not, so they are excluded.
_CODE_ATTRIBUTES = "code consts names varnames freevars argcount posonlyargcount kwonlyargcount exceptiontable".split()
# Opcodes that load a global by name, and built-ins that give dynamic access to any global.
_GLOBAL_LOAD_OPS = {"LOAD_GLOBAL", "LOAD_NAME", "LOAD_FROM_DICT_OR_GLOBALS"}
_DYNAMIC_ACCESS_BUILTINS = {"globals", "eval", "exec"}


def _find_source_files(package: str) -> list[Path]:
    """List the source files of a top-level package or module without importing it. Empty if it is not found."""
    with suppress(ValueError):
        if spec := find_spec(package):
            files = [
                file
                for folder in spec.submodule_search_locations or ()
                for file in Path(folder).rglob("*.py")
            ]
            return sorted(filter(Path.is_file, files or [Path(spec.origin or "")]))
    return []


def _hash_files(files: Sequence[Path]) -> str:
    return hashlib.sha256(
        b"".join(hashlib.sha256(file.read_bytes()).digest() for file in files)
    ).hexdigest()


@cache
def _get_package_version(package: str) -> str:
    """Return an installed package's version and source hash, since it may be redeployed without a version bump."""
    return f"{getattr(sys.modules[package], '__version__', '')} {_hash_files(_find_source_files(package))}"


def _get_library_version(module_name: str | None) -> str | None:
    """Return the version of the library containing a module: empty for the standard library, None for user code."""
    package = (module_name or "__main__").partition(".")[0]
    if package in sys.stdlib_module_names:
        return ""
    path = Path(getattr(sys.modules.get(module_name), "__file__", None) or "")
    is_pickled_by_value = package in (
        "__main__",
        *cloudpickle.list_registry_pickle_by_value(),
    )
    if is_pickled_by_value or _PACKAGE_DIRS.isdisjoint(path.parts):
        return None
    return _get_package_version(package if package in sys.modules else module_name)


def _get_explicit_identity(value: object) -> str | None:
    identity = getattr(value, "identity", None)
    return identity if isinstance(identity, str) else None


def _iter_instructions(code: CodeType) -> Iterator[dis.Instruction]:
    yield from (
        instr for instr in dis.get_instructions(code) if instr.opname != "EXTENDED_ARG"
    )
    for constant in code.co_consts:
        if isinstance(constant, CodeType):
            yield from _iter_instructions(constant)


def _iter_global_paths(code: CodeType) -> Iterator[tuple[str, ...]]:
    """Yield the name of each global that the code loads, followed by the attribute chain accessed on it."""
    instructions = list(_iter_instructions(code))
    for index, instr in enumerate(instructions):
        if instr.opname in _GLOBAL_LOAD_OPS:
            attributes = takewhile(
                lambda op: op.opname == "LOAD_ATTR",
                islice(instructions, index + 1, None),
            )
            yield instr.argval, *(attribute.argval for attribute in attributes)


def _get_members(namespace: dict) -> dict:
    """Return the attributes of a class or module, excluding non-callable dunder attributes."""
    return {
        name: value
        for name, value in sorted(namespace.items())
        if callable(value) or not name.startswith("__")
    }


def _iter_referenced_globals(function: FunctionType) -> Iterator[tuple]:
    """Yield the name and value of each global that a function can read.

    For a user module, only the accessed attribute is included. If the module itself is passed as an argument, such as
    to `getattr` or a helper, any attribute may be read, so the whole module is included.
    """
    for name, *attributes in sorted(set(_iter_global_paths(function.__code__))):
        if name in function.__globals__:
            value = function.__globals__[name]
            for attribute in attributes:
                is_user_module = (
                    isinstance(value, ModuleType)
                    and _get_library_version(value.__name__) is None
                )
                if not is_user_module or attribute not in vars(value):
                    break
                value = vars(value)[attribute]
            yield name, value
        elif name in _DYNAMIC_ACCESS_BUILTINS:
            yield name, _get_members(function.__globals__)


def _iter_imported_packages(code: CodeType, current_package: str) -> Iterator[str]:
    """Yield the top-level packages that the code imports, resolving relative imports against `current_package`."""
    instructions = list(_iter_instructions(code))
    # The import level, which is positive for relative imports, is loaded two instructions before IMPORT_NAME.
    for level, instr in zip(instructions, instructions[2:]):
        if instr.opname == "IMPORT_NAME":
            yield (current_package if level.argval else instr.argval).partition(".")[0]


def _get_lazy_imports(function: FunctionType) -> list[tuple[str, str]]:
    """Return source hashes of a function's lazy imports, following imports transitively through user code."""
    digests = {}
    pending = list(
        _iter_imported_packages(
            function.__code__, function.__globals__.get("__name__", "")
        )
    )
    while pending:
        if (package := pending.pop()) in digests or package in sys.stdlib_module_names:
            continue
        files = _find_source_files(package)
        digests[package] = _hash_files(files)
        for file in (file for file in files if _PACKAGE_DIRS.isdisjoint(file.parts)):
            with suppress(SyntaxError):
                pending += _iter_imported_packages(
                    compile(file.read_bytes(), file, "exec"), package
                )
    return sorted(digests.items())


def _get_function_state(func: FunctionType) -> list:
    version = _get_library_version(func.__globals__.get("__name__"))
    state = [func.__defaults__, func.__kwdefaults__, func.__closure__]
    if version is not None:
        return [func.__module__, func.__code__, version, *state]
    return [
        func.__code__,
        list(_iter_referenced_globals(func)),
        _get_lazy_imports(func),
        vars(func),
        *state,
    ]


def _get_object_state(value: object) -> list:
    """Return an object's pickle state. For unpicklable objects, such as locks, use the class and any `__dict__`."""
    try:
        reducer = cloudpickle.Pickler.dispatch_table.get(type(value))
        reduced = reducer(value) if reducer else value.__reduce_ex__(4)
    except (TypeError, ValueError, RuntimeError, pickle.PicklingError):
        return [type(value), getattr(value, "__dict__", None)]
    if isinstance(reduced, str):
        return [
            getattr(value, "__module__", None),
            reduced,
            getattr(value, "__wrapped__", None),
        ]
    return [*reduced[:3], *(list(items or ()) for items in reduced[3:5])]


def _get_fingerprint_parts(value: object) -> list:
    match value:
        case ModuleType() if (
            version := _get_library_version(value.__name__)
        ) is not None:
            return [value.__name__, version]
        case ModuleType():
            return [_get_members(vars(value))]
        case type() if (version := _get_library_version(value.__module__)) is not None:
            return [value.__module__, value.__qualname__, version]
        case type():
            return [value.__name__, value.__bases__, _get_members(vars(value))]
        case MethodType() if (
            identity := _get_explicit_identity(value.__self__)
        ) is not None:
            return [identity, value.__name__]
        case _ if (
            callable(value) and (identity := _get_explicit_identity(value)) is not None
        ):
            return [identity]
        case FunctionType():
            return _get_function_state(value)
        case CodeType():
            return [getattr(value, f"co_{attribute}") for attribute in _CODE_ATTRIBUTES]
        case CellType():
            return [] if value == CellType() else [value.cell_contents]
        case _ if type(value) in (list, tuple):
            return list(value)
        case _ if type(value) is dict:
            return [part for item in value.items() for part in item]
        case _:
            return _get_object_state(value)


def fingerprint(value: object) -> str:
    """Return the SHA-256 of a value's content. The hash covers:

    - Objects: the class and full state, including private attributes and complete array contents.
    - Functions: the code, defaults, closure, and referenced globals and module attributes.
    - Modules used as a whole, and globals reachable through `eval` or `globals`: all attributes.
    - Lazily imported packages: the source files, which are read without importing the package.
    - Classes: the methods, attributes and base classes.
    - Code from an installed package: its name, plus the version and source files of the whole package.
    - Callables and bound method instances with a string `identity` attribute: that string instead of their content.
    """
    # Keep a reference to each object so that its id cannot be reused after garbage collection.
    memo: dict[int, tuple[object, bytes]] = {}

    def hash_object(obj: object, depth: int) -> bytes:
        if type(obj) in _PRIMITIVE_TYPES:
            return hashlib.sha256(pickle.dumps(obj, 4)).digest()
        if id(obj) not in memo:
            memo[id(obj)] = obj, hash_object(
                f"the enclosing value at depth {depth}", depth
            )
            if isinstance(obj, (set, frozenset)):
                digests = [
                    hash_object(type(obj), depth + 1),
                    *sorted(hash_object(member, depth + 1) for member in obj),
                ]
            else:
                digests = [
                    hash_object(part, depth + 1)
                    for part in (type(obj).__name__, *_get_fingerprint_parts(obj))
                ]
            memo[id(obj)] = obj, hashlib.sha256(b"".join(digests)).digest()
        return memo[id(obj)][1]

    return hash_object(value, 0).hex()
