"""Bronze, silver and gold jobs, the daily pipeline that orchestrates them, and store and history maintenance."""
