"""The JDBC reader forces the declared column types (no database is started here)."""

from dinerlake.sources.jdbc import _custom_schema


def test_custom_schema_lists_declared_types():
    assert _custom_schema("waiters") == "id BIGINT, name STRING, created_at TIMESTAMP_NTZ"
    assert "total_amount DECIMAL(10,2)" in _custom_schema("dining_orders")
