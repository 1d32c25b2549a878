SELECT * FROM ${parts/latest_users}
