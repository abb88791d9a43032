from spendmill.cli import main

main()
