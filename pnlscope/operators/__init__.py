"""DataFrame -> DataFrame building blocks of the P&L jobs."""
