from ledgermill.cli import main

main()
