"""Banking domain: customers, accounts, ledger, transfers and loans."""
