"""Column expressions shared by the document builders and reports (all JVM-side built-ins)."""
from docfold.functions.releases import parse_release, release_literal, whole_release

__all__ = [
            "parse_release", "release_literal",
           "whole_release"]
