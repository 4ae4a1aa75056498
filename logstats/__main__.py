"""``python -m logstats``: list the table jobs or run one."""

from logstats.jobs import main

main()
