"""Licences from headers and from licence files in directories above; all files are made up."""

from rollcall.llm import licenses


def test_own_header_wins_over_the_nearest_licence_file(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "plain"), ("a/b/c/COPYING.md", "Licensed under CC BY-NC 4.0."),
            ("a/b/c/d/e.txt", None), ("a/b/c/own.txt", "text\n# Licensed under the Apache License, Version 2.0.\nmore"),
            ("z/x.txt", "Her driving licence was lost in the sea"), ("ab/x.txt", ""), (None, "Released under the MIT License."),
            ("a/b/x.txt", "plain")]
    found = licenses.licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert sorted(((str(r.path), r.license, r.inherited_from) for r in found), key=str) == sorted([
        ("a/LICENSE", "MIT", None), ("a/b/x.txt", "MIT", "a"), ("a/b/x.txt", "MIT", "a"), ("a/b/c/COPYING.md", "CC-BY-NC-4.0", None),
        ("a/b/c/d/e.txt", "CC-BY-NC-4.0", "a/b/c"), ("a/b/c/own.txt", "Apache-2.0", None), ("z/x.txt", None, None),
        ("ab/x.txt", None, None), ("None", None, None)], key=str)
    assert licenses.licences(spark.createDataFrame([], "path string, text string")).count() == 0
