"""More jobs against SQL statements of their results: exports, report suite, feed reports, keys and search."""

import pytest
from reelstat.plans import exports
from tests.compare import assert_same, duck
from tests.conftest import data_root


def test_export_row_counts(spark, workdir):
    root = data_root("sf0.001")
    assert_same(exports.database_export_tab_text(spark, root, out_root=workdir), duck(root),
                exports.EXPORTED_TABLE_ROWS_SQL)
