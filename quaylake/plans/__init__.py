"""Query plans of the retail load: silver and gold tables, audits and analytics."""
