"""Reports and audits over the shop tables and the message history."""
