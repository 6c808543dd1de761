"""Derive CLI commands, options and help text from job signatures and docstrings."""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Sequence


def public_functions(*modules: types.ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "inputs", "output"):
            continue
        param_type = parameter.annotation
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        elif typing.get_origin(param_type) is Sequence:
            kwargs |= {"type": typing.get_args(param_type)[0], "nargs": "+"}
        else:
            kwargs["type"] = param_type
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def summary(docstring: str) -> str:
    return docstring.splitlines()[0].replace("`", "")
