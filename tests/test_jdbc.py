"""Choosing the JDBC driver from the connection URL."""

import pytest

from duebook.sources.jdbc import driver_for


def test_driver_follows_the_url():
    assert driver_for("jdbc:postgresql://db:5432/finance") == "org.postgresql.Driver"
    assert driver_for("jdbc:mysql://db:3306/finance?useSSL=true") == "com.mysql.cj.jdbc.Driver"
    assert driver_for("jdbc:derby:memory:ledger;create=true") == "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_unknown_database_is_refused():
    with pytest.raises(ValueError):
        driver_for("jdbc:oracle:thin:@db:1521/finance")
