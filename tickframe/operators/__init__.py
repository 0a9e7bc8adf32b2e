"""DataFrame -> DataFrame operators over markets, accounts and dates."""
